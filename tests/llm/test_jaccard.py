"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from lidowatch.llm import jaccard
from lidowatch.llm import shingles as census
from lidowatch.llm.corpus import select_text_bytes
from lidowatch.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparing import rows
from tests.llm.building import make_corpus, lower, generate_text, split_on_whitespace


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_similar_pairs(shingle_sets: list[set], percent: int) -> list[tuple]:
    overlaps = (
        (high_id, low_id, len(a & b), len(a | b))
        for (low_id, a), (high_id, b) in combinations(enumerate(shingle_sets), 2)
    )
    return sorted(
        pair for pair in overlaps if pair[2] and 100 * pair[2] >= percent * pair[3]
    )


def reference_duplicate_groups(
    texts: list[str | None], size: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [shingles(text, size) for text in texts]
    component_ids = list(range(len(shingle_sets)))
    for high_id, low_id, *_ in reference_similar_pairs(shingle_sets, percent):
        merged = {component_ids[high_id], component_ids[low_id]}
        component_ids = [
            min(merged) if component_id in merged else component_id
            for component_id in component_ids
        ]
    return [
        (
            n,
            len(doc_shingles),
            component_ids[n],
            shingle_sets.index(doc_shingles) if doc_shingles else n,
        )
        for n, doc_shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Repeatedly copy texts with few or no edits, producing chains, clusters and many pairs near any threshold."""
    rng = Random(seed)
    texts = [
        rng.choices("a B b c d e f g É é".split(), k=length)
        for length in (0, 2, 5, 9, 20, 45, 70, 120)
    ]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randrange(3)] = rng.choices(
                "abcxyz", k=rng.randrange(3)
            )
        texts.append(words)
    return [
        rng.choice([" ", "\n "]).join(words) for words in rng.sample(texts, len(texts))
    ]


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(("size", "percent", "fragments"), [(5, 80, 8), (2, 65, 3)])
def test_connected_components_match_brute_force(spark, size, percent, fragments):
    texts = generate_near_duplicates(size)
    groups = find_near_duplicate_groups(
        make_corpus(spark, texts), size, percent, fragments
    )
    assert rows(groups) == reference_duplicate_groups(texts, size, percent)


def test_partial_overlaps_sum_to_exact_overlap_for_each_similar_class_pair(spark):
    texts = generate_near_duplicates(0)
    shingle_sets = [shingles(text, 5) for text in texts]
    pairs, members = find_similar_pairs(make_corpus(spark, texts))
    expected = [
        pair
        for pair in reference_similar_pairs(shingle_sets, 80)
        if all(
            shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in pair[:2]
        )
    ]
    assert (
        any(100 * intersection == 80 * union for *_, intersection, union in expected)
        and rows(pairs) == expected
    )
    assert rows(members) == [
        (doc_id, size, class_id)
        for doc_id, size, _, class_id in reference_duplicate_groups(texts)
    ]


@pytest.fixture
def counted(monkeypatch):
    """Record the number of candidate pairs passed to each overlap computation."""
    pair_counts = []
    original_links = jaccard._SimilarityJoin.links
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "links",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_links(join, pairs),
    )
    return pair_counts


def test_cluster_near_threshold_is_grouped_exactly_with_few_candidate_pairs(
    spark, counted
):
    rng, texts = Random(0), []
    for i in range(500):
        edited_positions = rng.sample(range(150), 3)
        texts.append(
            " ".join(
                f"edit{i}" if position in edited_positions else f"word{position}"
                for position in range(150)
            )
        )
    assert rows(
        find_near_duplicate_groups(make_corpus(spark, texts))
    ) == reference_duplicate_groups(texts)
    assert sum(counted) < 10 * len(texts)


def test_candidate_pairs_scale_linearly_with_cluster_size(spark, counted):
    words = generate_text(Random(0), 150).split()
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 :]])
        for i in range(1500)
    ]
    assert rows(drop_near_duplicates(make_corpus(spark, texts)), "doc_id", "size") == [
        (0, "extra")
    ]
    assert sum(counted) < 10 * len(texts)


def test_signatures_prune_candidate_pairs_of_long_templated_texts(
    spark, counted, monkeypatch
):
    monkeypatch.setattr(jaccard, "_CLASSES_PER_BLOCK", 32)
    rng, texts = Random(0), []
    for _ in range(150):
        # Some shingle sets are just small enough to get a shorter signature.
        positions = range(rng.randint(2040, 2070))
        texts.append(
            " ".join(
                f"word{position}" + rng.choice("ab") * (position % 15 == 7)
                for position in positions
            )
        )
    texts += [f"{text} {generate_text(rng, 30)}" for text in texts[:20]]
    assert rows(
        find_near_duplicate_groups(make_corpus(spark, texts))
    ) == reference_duplicate_groups(texts)
    assert sum(counted) < len(texts)


def test_multi_stage_shuffle_preserves_shingle_counts_and_emits_few_rows(
    spark, monkeypatch
):
    texts = select_text_bytes(make_corpus(spark, generate_near_duplicates(1)))
    expected = rows(census.count_unique_shingles(texts, 5))
    monkeypatch.setattr(census, "_TEXT_BYTES_PER_BUCKET", 100)
    monkeypatch.setattr(census, "_FAN_OUT", 8)
    assert (
        any(unique for _, unique in expected)
        and rows(census.count_unique_shingles(texts, 5)) == expected
    )
    batches = texts.toArrow().combine_chunks().to_batches()
    [bucketed] = census._bucket_shingles(batches, 5, buckets=200**3, width=200**2)
    assert len(bucketed) <= 200


def test_near_duplicate_edge_cases(spark):
    prefix, suffix, other_suffix = (
        generate_text(Random(seed), 100_000) for seed in range(3)
    )
    texts = [
        None,
        "",
        " ",
        " ",
        "a b",
        "A\tB",
        "a b c",
        prefix + suffix,
        prefix + other_suffix,
        f"x {prefix}{suffix}",
    ]
    docs = make_corpus(spark, [*texts, (6, "a b c"), (6, "a b"), (None, "a b c")])
    assert rows(find_near_duplicate_groups(docs)) == reference_duplicate_groups(texts)
    assert find_near_duplicate_groups(docs.limit(0)).isEmpty()
