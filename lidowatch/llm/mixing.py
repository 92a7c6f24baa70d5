"""Mix data sources to target weights with weighted fair queueing (Demers, Keshav and Shenker, 1989) in Spark SQL.

Each source is a queue of documents, reshuffled every epoch. A draw's virtual finish time is its source's cumulative
word count divided by the source's target. The mixture is all draws ordered by finish time, up to the budget, so
every prefix of the mixture also has the target proportions.

Both cumulative sums are computed in two levels, over blocks of about sqrt(n) rows, so no task holds an entire source.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.llm.corpus import (
    join_by_id,
    get_shuffle_partitions,
    deduplicate_documents,
)
from lidowatch.sinks.workspace import materialize


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.array(*[F.lit(float(value)) for value in weight_cycle]),
        source_index % len(weight_cycle),
    )
    return (
        docs.dropna(subset="doc_id")
        .select("source")
        .distinct()
        .withColumn("weight", weight)
    )


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left-join a table with one row per source, using null-safe equality on ``source``."""
    per_source = per_source.withColumnRenamed("source", "its_source")
    return df.join(
        per_source, F.col("source").eqNullSafe(F.col("its_source")), "left"
    ).drop("its_source")


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` times its size and redistributing the excess.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a candidate level
    (words per unit weight) by assuming all earlier sources are saturated, and the maximum is the true level. The
    unpartitioned windows hold only one row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    sources = _join_by_source(
        totals,
        weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")),
    )
    capacity = F.when(
        F.col("weight").isNotNull(), F.col("source_size") * max_epochs
    ).otherwise(0)
    ascending_window = Window.orderBy(capacity / F.col("weight"), "source")
    remaining_budget = budget - F.zeroifnull(
        F.sum(capacity).over(
            ascending_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    descending_window = Window.orderBy(
        F.desc(capacity / F.col("weight")), F.desc("source")
    )
    levels = sources.withColumn(
        "level", remaining_budget / F.sum("weight").over(descending_window)
    )
    target = F.least(
        capacity.cast("double"),
        F.col("weight") * F.max("level").over(Window.partitionBy()),
    )
    return levels.select("source", "source_size", "documents", target.alias("target"))


def _with_cumulative_words(
    draws: DataFrame, queue_cols: list[str], block_col: str, order_cols: list[str]
) -> DataFrame:
    """Add ``before``, the total ``size`` of preceding draws in each queue, ordered by ``block_col`` and ``order_cols``."""
    preceding_rows = (Window.unboundedPreceding, -1)
    block_sizes = draws.groupBy(*queue_cols, block_col).agg(F.sum("size").alias("size"))
    block_offset = F.sum("size").over(
        Window.partitionBy(*queue_cols).orderBy(block_col).rowsBetween(*preceding_rows)
    )
    local_offset = F.sum("size").over(
        Window.partitionBy(*queue_cols, block_col)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_rows)
    )
    offsets = block_sizes.select(*queue_cols, block_col, block_offset.alias("before"))
    joined = draws.withColumn("within", local_offset).join(
        offsets, [*queue_cols, block_col]
    )
    return joined.withColumn("before", F.zeroifnull("before") + F.zeroifnull("within"))


class DataMixture:
    """A weighted mixture of ``docs``, where ``weights`` is a table of ``source`` and ``weight``.

    A document's size is its word count, split on ASCII whitespace. ``budget`` is in words and defaults to the total
    size of all documents. Documents are drawn whole, at most ``max_epochs`` times each. A source stops at the draw
    that crosses its target and the mixture at the draw that crosses the budget, so each source ends within one of its
    own documents of its target. The result is deterministic for a given ``seed``, regardless of partitioning.

    Null is a valid source. Sources without a positive, finite weight are never drawn, and a source with several
    weights uses the largest. A null or empty text has size 0 and is never drawn; long texts are counted in full. Ties
    in finish time are broken by id. Null and duplicate ids are handled as in ``deduplicate_documents``, other columns
    do not affect the mixture, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if max_epochs < 1 or (budget or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1 and the budget must not be negative"
            )
        self.docs = deduplicate_documents(docs)
        word_count = F.zeroifnull(
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        ).cast("bigint")
        self.sizes = materialize(
            self.docs.select("doc_id", "source", word_count.alias("size")), "sizes"
        )
        n_documents, n_words = self.sizes.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        self.budget = n_words if budget is None else budget
        self.max_epochs = max_epochs
        self.seed = seed
        self.time_slots = max(
            isqrt(n_documents), 4 * get_shuffle_partitions(docs.sparkSession)
        )
        self.targets = materialize(
            _allocate_source_budgets(self.sizes, weights, self.budget, max_epochs),
            "targets",
        )

    def schedule(self) -> DataFrame:
        """Return one row per draw: ``doc_id``, ``size``, ``epoch``, ``finish`` time and ``position`` (0-based word offset)."""
        sources = self.targets.filter("target > 0").withColumn(
            "queue", F.row_number().over(Window.orderBy("source"))
        )
        draws = _join_by_source(self.sizes.filter("size > 0"), sources).dropna(
            subset="queue"
        )
        draws = draws.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
        )
        random_fraction = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id", "epoch"), 16)
            / 2.0**48
        )
        sort_key = F.col("epoch") + random_fraction
        block = F.floor(sort_key * F.sqrt("documents")).alias("block")
        draws = draws.select(
            "doc_id", "size", "epoch", "queue", "target", sort_key.alias("turn"), block
        )
        queued = _with_cumulative_words(
            draws, ["queue"], "block", ["turn", "doc_id"]
        ).filter("before < target")

        # Every source draws at a uniform rate and reaches its target at time 1, so equal-width time slots are balanced.
        finish_time = (F.col("before") + F.col("size")) / F.col("target")
        slot = F.floor(finish_time * self.time_slots).alias("slot")
        timed_draws = materialize(
            queued.select("doc_id", "size", "epoch", finish_time.alias("finish"), slot),
            "draws",
        )
        merged = _with_cumulative_words(
            timed_draws.repartitionByRange("slot"),
            [],
            "slot",
            ["finish", "doc_id", "epoch"],
        )
        within_budget = merged.filter(F.col("before") < self.budget)
        return within_budget.select(
            "doc_id", "size", "epoch", "finish", F.col("before").alias("position")
        )

    def summary(self) -> DataFrame:
        """Return one row per document: ``size``, its source's ``source_size`` and ``target``, and words drawn (``taken``)."""
        words_drawn = (
            self.schedule().groupBy("doc_id").agg(F.sum("size").alias("taken"))
        )
        documents = _join_by_source(self.sizes, self.targets).join(
            words_drawn, "doc_id", "left"
        )
        return documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        ).fillna({"taken": 0})

    def rows(self) -> DataFrame:
        """Return the mixture in order, one document row per draw, with ``epoch`` and ``position`` added or replaced."""
        drawn_docs = join_by_id(
            self.docs.select("doc_id", F.struct("*").alias("row")),
            materialize(self.schedule(), "mix"),
        )
        row = (
            F.col("row")
            .withField("epoch", F.col("epoch"))
            .withField("position", F.col("position"))
        )
        return drawn_docs.select(row.alias("row")).select("row.*").orderBy("position")
