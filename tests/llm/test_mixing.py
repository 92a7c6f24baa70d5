"""Test source mixing against reference water-filling targets and the expected queue merge order."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from lidowatch.llm.mixing import DataMixture, assign_cyclic_weights
from tests.comparing import rows
from tests.llm.building import (
    make_dataframe,
    split_on_whitespace,
    add_conflicting_columns,
)


def documents(spark, records):
    return add_conflicting_columns(
        make_dataframe(spark, records, "doc_id bigint, source string, text string")
    )


def reference_mixing_targets(sizes: Counter, weights: dict, budget: int) -> dict:
    capped = {}
    while True:
        level = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if level * weights[source] > 3 * size
        }
        if over_cap == capped:
            return {
                source: capped.get(source, level * weights[source]) for source in sizes
            }
        capped = over_cap


@pytest.mark.usefixtures("tiny_batches")
def test_schedule_is_ordered_by_virtual_time_and_meets_targets(spark):
    rng = Random(0)
    sources = ["B"] * 6 + ["a"] * 500 + ["z"] * 200 + ["é"] * 120 + [None] * 150
    records = [
        (doc_id, source, "word\n" * rng.randrange(20))
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, records)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(rows(weights)) == {"B": 5, "a": 2, "z": 1, "é": 5, None: 2}
    sizes = Counter(
        source for _, source, text in records for _ in split_on_whitespace(text)
    )
    targets = reference_mixing_targets(sizes, dict(rows(weights)), sizes.total())

    mixture = DataMixture(docs, weights)
    draws = mixture.schedule().orderBy("position").collect()
    sampled_words = Counter()
    for draw in draws:
        sampled_words[sources[draw.doc_id]] += draw.size
        assert draw.finish == pytest.approx(
            sampled_words[sources[draw.doc_id]] / targets[sources[draw.doc_id]]
        )
    assert [draw.finish for draw in draws] == sorted(draw.finish for draw in draws)
    assert [draw.position for draw in draws] == [
        0,
        *accumulate(draw.size for draw in draws[:-1]),
    ]
    assert draws[
        -1
    ].position < sizes.total() <= sampled_words.total() and sampled_words == pytest.approx(
        targets, abs=19
    )
    assert (
        len({(draw.doc_id, draw.epoch) for draw in draws}) == len(draws)
        and max(d.epoch for d in draws) == 2
    )

    summary = DataMixture(docs.repartition(5), weights).summary().collect()
    draw_counts = Counter(draw.doc_id for draw in draws)
    assert len(summary) == len(records) and all(
        row.taken == row.size * draw_counts[row.doc_id] for row in summary
    )
    assert {row.source: row.target for row in summary} == pytest.approx(targets)


def test_mixture_edge_cases(spark, capsys):
    records = [
        (1, "a", "w " * 500_000),
        (2, "a", None),
        (3, "empty", ""),
        *[(4, None, "x")] * 2,
        (None, "a", "x"),
    ]
    docs = documents(spark, [*records, (5, "unweighted", "x"), (6, "b", "x")])
    weight_records = [
        ("a", 1.0),
        ("a", None),
        (None, 1.0),
        ("empty", 1.0),
        ("absent", 9.0),
        ("b", float("nan")),
        ("b", 0.0),
    ]
    weights = make_dataframe(spark, weight_records, "source string, weight double")
    mixture = DataMixture(docs, weights, budget=10**9, max_epochs=2)
    assert dict(rows(mixture.summary(), "doc_id", "taken")) == {
        1: 1_000_000,
        2: 0,
        3: 0,
        4: 2,
        5: 0,
        6: 0,
    }
    mixed = mixture.rows()
    assert mixed.columns == docs.columns
    ordered_rows = [(row.doc_id, row.epoch, row.size) for row in mixed.collect()]
    assert ordered_rows == [
        (1, 0, "extra"),
        (4, 0, "extra"),
        (1, 1, "extra"),
        (4, 1, "extra"),
    ]
    mixed.explain()
    assert "Python" not in capsys.readouterr().out
    assert (
        DataMixture(docs.limit(0), weights).summary().isEmpty()
        and DataMixture(docs, weights.limit(0)).rows().isEmpty()
    )
