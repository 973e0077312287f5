import math
import random

import pytest
from pyspark.sql import functions as F

from coinstrata.llm.mixing import (
    round_robin_weights,
    named_weights,
    plan_mix,
    replicate_rows,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_documents


def water_fill(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if uncapped[name] * level > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {
                source: weight * level for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_tilted_sampling_rates_and_copy_counts_meet_source_targets(spark):
    rng = random.Random(11)
    counts = {"Z": 20, "a": 600, "b": 200, "é": 250, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "w " * (50 if i % 3 == 0 else int(rng.lognormvariate(4, 1))), source)
        for i, source in enumerate(sources)
    ]
    rows += [(None, "w " * 30_000, "a"), (-1, None, "b"), rows[30]]
    plan = plan_mix(
        make_documents(spark, rows), round_robin_weights([3, 1, 2]), budget=1.5
    ).collect()

    by_source = {
        name: [row for row in plan if row.document.source == name] for name in counts
    }
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = water_fill(
        sizes, dict(zip(counts, [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values())
    )
    assert len(plan) == len(rows)
    assert targets["Z"] == 2 * sizes["Z"] and targets["a"] < 2 * sizes["a"]
    for source, group in by_source.items():
        target = targets[source]
        assert all(row.source_size == sizes[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            target, rel=1e-3
        )
        tilts = [math.log(row.rate) / row.size for row in group if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )

    reversed_plan = plan_mix(
        make_documents(spark, rows[::-1]), round_robin_weights([3, 1, 2]), budget=1.5
    )
    assert_rows(
        reversed_plan.select("doc_id", "copies"),
        [(row.doc_id, row.copies) for row in plan],
    )


def test_resamples_by_named_weights_and_preserves_columns(spark):
    rows = [(i, "w w", "down") for i in range(40)] + [(i, "w", "up") for i in range(20)]
    rows += [(1, "w " * 20, "unnamed"), (2, "", "blank")]
    corpus = make_documents(spark, rows)
    weights = named_weights({"down": 1, "up": 1, "blank": 5})
    mixed = replicate_rows(plan_mix(corpus, weights, budget=0.5))
    assert mixed.columns == corpus.columns
    source_counts = mixed.groupBy("source").agg(
        F.count("*"), F.count_distinct("doc_id")
    )
    assert_rows(source_counts, [("down", 15, 15), ("up", 30, 20)])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [(0.0, 0)]), ([(1, "a b")], [(4.0, 2)])],
)
def test_caps_targets_when_budget_exceeds_corpus_capacity(spark, rows, expected):
    plan = plan_mix(make_documents(spark, rows), round_robin_weights([1]), budget=5)
    assert_rows(plan.select("target", "copies"), expected)
