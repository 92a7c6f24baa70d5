"""Exact Jaccard self-join on word shingles using vertical partitioning.

Following Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017), shingles
are sorted in a global order, rarest first, and split by pivots into balanced fragments. A document has one segment
per fragment. The overlap of a pair is computed per fragment and then summed.

Candidate pairs are generated with the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), and the bitmap filter of Sandes et al. (2020), none of which produce false negatives.
Identical sets form an equivalence class, represented by its lowest id.

Texts generated from the same template share prefixes without meeting the threshold, and any exact join has to compare
them all. Classes are therefore grouped into blocks by family (minimum shingle hash), and both filtering and
verification run on block pairs. A signature or segment is shuffled once per block pair instead of once per candidate.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import (
    join_by_id,
    staging_tables,
    select_text_bytes,
    deduplicate_documents,
)
from lidowatch.llm.shingles import build_candidate_sets, count_unique_shingles
from lidowatch.operators.components import find_connected_components
from lidowatch.sinks.workspace import Stage, materialize

_PAIR_KEYS = ["high", "low"]
_CLASSES_PER_BLOCK = 256
_SIGNATURE_WORDS_PER_BLOCK = 2**16
_SIZE_FILTER = "one.size <= other.reach and other.size <= one.reach"
_CANDIDATES_SCHEMA = (
    "high bigint, low bigint, high_group bigint, low_group bigint, distance double"
)


def _shingle_rank() -> Column:
    """Return a shingle's global sort key: a frequency bucket (four per doubling) followed by 56 bits of its hash."""
    frequency_bucket = F.least(F.floor(4 * F.log2("frequency")), F.lit(127))
    return F.shiftleft(frequency_bucket, 56) + F.shiftrightunsigned("shingle", 8)


def _rank_in_range(low: int, high: int) -> Callable[[Column], Column]:
    return lambda rank: (rank > low) & (rank <= high)


def _assign_blocks(classes: DataFrame, *extra_keys: str) -> DataFrame:
    """Add a ``block`` id, grouping classes by ``family``, signature length and the ``extra_keys`` columns.

    Blocks hold fewer classes when the texts are longer, which also bounds their size in bytes.
    """
    classes = classes.withColumn(
        "kin", F.xxhash64("family", F.size("signature"), *extra_keys)
    )
    block_fraction = F.greatest(
        F.lit(1 / _CLASSES_PER_BLOCK), F.size("signature") / _SIGNATURE_WORDS_PER_BLOCK
    )
    block_counts = (
        classes.groupBy("kin")
        .agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
        .filter("blocks > 1")
    )
    block = F.xxhash64("kin", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return (
        classes.join(block_counts, "kin", "left")
        .withColumn("block", block)
        .drop("kin", "blocks")
    )


def _hamming_distance(signature: Column, other: Column) -> Column:
    """Return the Hamming distance between two signatures, XOR-folding the longer to the length of the shorter."""
    n_words = F.least(F.size(signature), F.size(other))
    zero = F.lit(0).cast("bigint")

    def xor_fold(words: Column, index: Column) -> Column:
        indices = F.sequence(index, F.size(words) - 1, n_words)
        return F.aggregate(indices, zero, lambda acc, i: acc.bitwiseXOR(words[i]))

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            xor_fold(signature, index).bitwiseXOR(xor_fold(other, index))
        )

    return F.aggregate(F.sequence(F.lit(0), n_words - 1), zero, add_word_distance)


def _compare_signatures(classes: pa.Table, percent: int) -> pa.Table:
    """Return the pairs across two blocks, or within one, that pass the Hamming distance (bitmap) filter."""
    n_words = pc.min(pc.list_value_length(classes["signature"])).as_py()
    names = ["doc_id", "size", "group"]

    def get_block_arrays(block_id: pa.Scalar) -> list[np.ndarray]:
        block = classes.filter(pc.equal(classes["block"], block_id))
        bits = (
            pc.list_flatten(block["signature"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(block), -1, n_words)
        )
        return [
            *[block[name].to_numpy() for name in names],
            np.bitwise_xor.reduce(bits, axis=1),
        ]

    first = pc.min(classes["block"])
    second = pc.max(classes["block"])
    (ids, sizes, groups, bits), (other_ids, other_sizes, other_groups, other_bits) = (
        get_block_arrays(first),
        get_block_arrays(second),
    )
    distances = np.array(
        [np.bitwise_count(other_bits ^ row).sum(axis=1, dtype=np.int64) for row in bits]
    )
    distances = np.maximum(distances, np.abs(sizes[:, None] - other_sizes))
    size_sums = sizes[:, None] + other_sizes
    is_pair = (groups[:, None] != other_groups) & (
        (ids[:, None] > other_ids) | (first != second)
    )
    i, j = np.nonzero(
        is_pair & (distances * (100 + percent) <= size_sums * (100 - percent))
    )
    sorted_pairs = [
        np.sort(pair, axis=0)[::-1]
        for pair in ([ids[i], other_ids[j]], [groups[i], other_groups[j]])
    ]
    columns = [*sorted_pairs[0], *sorted_pairs[1], distances[i, j] / size_sums[i, j]]
    return pa.table(
        columns, names=[column.split()[0] for column in _CANDIDATES_SCHEMA.split(", ")]
    )


class _SimilarityJoin:
    """Staged tables for one similarity join, with its candidate generation and verification steps."""

    def __init__(
        self,
        docs: DataFrame,
        stage: Stage,
        words_per_shingle: int,
        percent: int,
        fragments: int,
    ):
        if words_per_shingle < 1 or fragments < 1 or not 0 < percent <= 100:
            raise ValueError(
                "words_per_shingle and fragments must be at least 1, and percent from 1 to 100"
            )
        self.stage = stage
        self.percent = percent
        self.fragments = fragments
        texts = select_text_bytes(deduplicate_documents(docs))
        unique_counts = stage(count_unique_shingles(texts, words_per_shingle))
        sets = stage(
            build_candidate_sets(texts, unique_counts, words_per_shingle, percent)
        )
        classes = stage(
            sets.dropna(subset="fingerprint")
            .groupBy("fingerprint", "size")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *[F.first(name).alias(name) for name in ("shingles", "signature")],
            )
        )
        members = sets.join(
            classes.selectExpr("fingerprint", "doc_id as class_id"),
            "fingerprint",
            "left",
        )
        self.members = members.selectExpr(
            "doc_id", "size as n_shingles", "coalesce(class_id, doc_id) as class_id"
        )
        # Block by MinHash: the more similar two sets are, the more likely they share the same minimum hash.
        self.blocks = stage(
            _assign_blocks(
                classes.select(
                    "doc_id", "signature", F.get("shingles", 0).alias("family")
                )
            )
        )
        self.ordered = stage(self._in_global_order(classes))
        self.segments = stage(self._cut(fragments))

    def _spare(self) -> Column:
        """Return how many of a set's shared shingles a matching set may be missing."""
        return F.size("ranks") - F.expr(f"({self.percent} * size + 99) div 100").cast(
            "int"
        )

    def _in_global_order(self, classes: DataFrame) -> DataFrame:
        """Return the sorted ``ranks`` of each class's shared shingles, dropping classes with too few to match."""
        postings = classes.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
        shared = postings.join(
            self.stage(frequencies.filter("frequency > 1")), "shingle"
        )
        ordered = shared.groupBy("doc_id", "size").agg(
            F.sort_array(F.collect_list(_shingle_rank())).alias("ranks")
        )
        return ordered.filter(self._spare() >= 0)

    def _cut(self, fragments: int) -> DataFrame:
        """Split ranks into one row per class and fragment. The pivots affect load balance only, not the overlaps."""
        quantiles = [i / fragments for i in range(fragments)]
        ranks = self.ordered.select(F.explode("ranks").alias("rank"))
        pivots = (
            ranks.agg(F.percentile_approx("rank", quantiles, 10 * fragments)).first()[0]
            or []
        )
        bounds = [-1, *pivots[1:], 2**63 - 1]
        segments = F.array(
            *[
                F.filter("ranks", _rank_in_range(low, high))
                for low, high in zip(bounds, bounds[1:])
            ]
        )
        rows = self.ordered.select(
            "doc_id", "size", F.posexplode(segments).alias("fragment", "segment")
        )
        return rows.filter(F.size("segment") > 0)

    def prefix_postings(self) -> DataFrame:
        """Return postings for each class's prefix: its rarest shingles, at least one of which any match must share.

        ``reach`` is the maximum size of a matching set if this shingle is the first one they share.
        """
        prefix = F.posexplode(F.slice("ranks", 1, self._spare() + 1)).alias(
            "place", "rank"
        )
        postings = self.ordered.select(
            "doc_id", "size", F.size("ranks").cast("bigint").alias("shared"), prefix
        )
        max_match_size = F.expr(
            f"(shared - place) * {100 + self.percent} div {self.percent} - size"
        )
        return postings.select("rank", "doc_id", "size", max_match_size.alias("reach"))

    def hub_candidates(self) -> DataFrame:
        """Pair each posting only with its shingle's hub, the class with the highest ratio of ``reach`` to ``size``."""
        posting = F.struct("doc_id", "size", "reach")
        postings = self.prefix_postings()
        centrality = F.struct(F.col("reach") / F.col("size"), F.bitwise_not("doc_id"))
        hubs = postings.groupBy("rank").agg(
            F.max_by(posting, centrality).alias("other"), F.count("*").alias("count")
        )
        hubs = self.stage(hubs.filter("count > 1"))
        hub_pairs = (
            postings.select("rank", posting.alias("one"))
            .join(hubs, "rank")
            .filter(_SIZE_FILTER)
        )
        id_cols = ["one.doc_id", "other.doc_id"]
        size_sum = F.col("one.size") + F.col("other.size")
        pairs = (
            hub_pairs.select(F.greatest(*id_cols), F.least(*id_cols), size_sum)
            .toDF(*_PAIR_KEYS, "sizes")
            .filter("high > low")
        )
        distance = _hamming_distance(F.col("high_signature"), F.col("low_signature"))
        passes_bitmap_filter = distance * (100 + self.percent) <= F.col("sizes") * (
            100 - self.percent
        )
        return (
            self._with_both(pairs.distinct(), "signature")
            .filter(passes_bitmap_filter)
            .select(_PAIR_KEYS)
        )

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Add the ``block`` or ``signature`` of both sides of each pair as ``high_<column>`` and ``low_<column>``."""
        for side in _PAIR_KEYS:
            pairs = pairs.join(
                self.blocks.selectExpr(
                    f"doc_id as {side}", f"{column} as {side}_{column}"
                ),
                side,
            )
        return pairs

    def candidates_between(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose postings differ in ``group``, with their ``groups`` and ``distance``.

        Each block pair is compared once, regardless of how many prefix shingles it shares. Only postings outside a
        shingle's largest group probe for matches, so that group is never compared with itself.
        """
        group_stats = postings.groupBy("rank", "group").agg(
            F.count("*").alias("count"), F.min("size").alias("size")
        )
        rank_stats = group_stats.groupBy("rank").agg(
            F.count("*").alias("groups"),
            F.max_by("group", F.struct("count", "group")).alias("largest_group"),
            F.min("size").alias("least_size"),
        )
        multi_group_ranks = self.stage(rank_stats.filter("groups > 1"))
        postings = self.stage(
            postings.join(multi_group_ranks, "rank").filter("reach >= least_size")
        )
        is_probe = F.bool_or(F.col("group") != F.col("largest_group")).alias("looks")
        classes = (
            postings.groupBy("doc_id", "size", "group")
            .agg(is_probe)
            .join(self.blocks, "doc_id")
        )
        classes = self.stage(_assign_blocks(classes, "looks"))
        bound_exprs = [
            "min(size) as size",
            "max(reach) as reach",
            "min(group) as first_group",
            "max(group) as last_group",
        ]
        block_postings = postings.join(classes.select("doc_id", "block"), "doc_id")
        block_index = self.stage(
            block_postings.groupBy("rank", "block").agg(
                is_probe, *map(F.expr, bound_exprs)
            )
        )
        block_pairs = (
            block_index.filter("looks")
            .alias("one")
            .join(block_index.alias("other"), "rank")
            .filter(
                f"{_SIZE_FILTER} and (one.first_group != other.last_group or one.last_group != other.first_group)"
            )
            .selectExpr(
                "least(one.block, other.block) as first",
                "greatest(one.block, other.block) as second",
            )
            .distinct()
            .withColumn(
                "block", F.explode(F.array_distinct(F.array("first", "second")))
            )
        )
        percent = self.percent

        def compare_blocks(block_pair: pa.Table) -> pa.Table:
            return _compare_signatures(block_pair, percent)

        candidates = (
            block_pairs.join(classes, "block")
            .groupBy("first", "second")
            .applyInArrow(compare_blocks, _CANDIDATES_SCHEMA)
        )
        return candidates.select(
            *_PAIR_KEYS, F.array("high_group", "low_group").alias("groups"), "distance"
        )

    def _with_segments(self, candidates: DataFrame) -> DataFrame:
        """Return one row per block pair and fragment, with its candidate ``pairs`` and their ``segments`` keyed by id."""
        blocks = F.sort_array(F.array("high_block", "low_block"))
        pairs = F.collect_list(F.struct(_PAIR_KEYS)).alias("pairs")
        block_pairs = self.stage(
            self._with_both(candidates, "block")
            .groupBy(blocks.alias("blocks"))
            .agg(pairs)
        )
        candidate_ids = block_pairs.select(
            "blocks",
            F.explode(F.array_union("pairs.high", "pairs.low")).alias("doc_id"),
        )
        segments_by_id = F.expr(
            "map_from_entries(collect_list(struct(doc_id, struct(size, segment)))) as segments"
        )
        segments = (
            candidate_ids.join(self.segments, "doc_id")
            .groupBy("blocks", "fragment")
            .agg(segments_by_id)
        )
        replicated_pairs = block_pairs.withColumn(
            "fragment", F.explode(F.lit(list(range(self.fragments))))
        )
        return segments.join(
            replicated_pairs.hint("shuffle_hash"), ["blocks", "fragment"]
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, with ``intersection`` (summed over fragments) and ``union``."""

        def add_partial_overlap(pair: Column) -> Column:
            high, low = (F.col("segments")[pair[side]] for side in _PAIR_KEYS)
            overlap = F.array_size(F.array_intersect(high["segment"], low["segment"]))
            return pair.withField("sizes", high["size"] + low["size"]).withField(
                "overlap", overlap
            )

        return (
            self._with_segments(candidates)
            .select(F.inline(F.transform("pairs", add_partial_overlap)))
            .filter("overlap > 0")
            .groupBy(*_PAIR_KEYS, "sizes")
            .agg(F.sum("overlap").alias("intersection"))
            .selectExpr(*_PAIR_KEYS, "intersection", "sizes - intersection as union")
            .filter(100 * F.col("intersection") >= self.percent * F.col("union"))
        )

    def links_between_groups(self, candidates: DataFrame) -> DataFrame:
        """Return at least one match for each pair of groups that has any, verifying the closest candidate first."""
        closest = F.min(F.struct("distance", *_PAIR_KEYS)).alias("closest")
        closest_pairs = self.stage(
            candidates.groupBy("groups").agg(closest).select("groups", "closest.*")
        )
        matched = self.stage(
            closest_pairs.join(self.links(closest_pairs), _PAIR_KEYS, "left_semi")
        )
        remaining = candidates.join(matched, "groups", "left_anti").join(
            closest_pairs, _PAIR_KEYS, "left_anti"
        )
        return matched.select(_PAIR_KEYS).union(
            self.stage(self.links(remaining).select(_PAIR_KEYS))
        )


def _with_component_id(
    rows: DataFrame, node: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name``, holding the lowest id in the connected component of the ``node`` column."""
    joined = rows.join(components.withColumnRenamed("high", node), node, "left")
    return joined.withColumn(name, F.coalesce("low", node)).drop("low")


def find_similar_pairs(
    docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of equivalence classes, and the class membership of each document.

    Pairs have ``high``, ``low``, ``intersection`` and ``union``; membership has ``doc_id``, ``n_shingles`` and
    ``class_id``. Matching and edge cases follow ``find_near_duplicate_groups``. Prefer that function unless the pairs
    themselves are needed, since their number grows quadratically with the size of a near-duplicate cluster.
    """
    with staging_tables(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, stage, words_per_shingle, percent, fragments)
        candidates = join.candidates_between(
            join.prefix_postings().withColumn("group", F.col("doc_id"))
        )
        return materialize(join.links(candidates), "links"), materialize(
            join.members, "classes"
        )


def find_near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Cluster near-duplicates, returning each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard similarity of
    their shingle sets is at least ``percent`` (inclusive). ``component_id`` is the lowest id in the connected
    component, and ``class_id`` is the lowest id with an identical set. Near-duplicates are first matched against a
    hub, then the candidates between the resulting groups are verified. Only pairs that cannot change a component
    are skipped.

    A text with fewer than ``words_per_shingle`` words is a single shingle. A null, empty or blank text has no shingles
    and never matches. Texts are not truncated; a task needs memory for about ten times its longest text. Null and
    duplicate ids are handled as in ``deduplicate_documents``, other columns are ignored, and empty input returns no rows.
    """
    with staging_tables(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, stage, words_per_shingle, percent, fragments)
        hub_pairs = stage(join.hub_candidates())
        hub_components = find_connected_components(
            stage(join.links(hub_pairs).select(_PAIR_KEYS)), stage
        )
        postings = stage(
            _with_component_id(
                join.prefix_postings(), "doc_id", hub_components, "group"
            )
        )
        unverified_pairs = stage(
            join.candidates_between(postings).join(hub_pairs, _PAIR_KEYS, "left_anti")
        )
        components = find_connected_components(
            hub_components.union(join.links_between_groups(unverified_pairs)), stage
        )
        groups = _with_component_id(
            join.members, "class_id", components, "component_id"
        )
        return materialize(
            groups.select("doc_id", "n_shingles", "component_id", "class_id"),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each ``find_near_duplicate_groups`` component, with all its columns."""
    groups = find_near_duplicate_groups(docs, words_per_shingle, percent)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return join_by_id(deduplicate_documents(docs), duplicate_ids, "left_anti")
