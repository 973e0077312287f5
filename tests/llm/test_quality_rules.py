import random

from coinstrata.llm.quality_rules import QualityThresholds, assess_quality
from tests.llm.corpus import make_documents, random_text


def run_quality_rules(spark, rows, **thresholds):
    result = assess_quality(
        make_documents(spark, rows), QualityThresholds(**thresholds)
    )
    return sorted(result.collect(), key=lambda row: row.doc_id or 0)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    rng = random.Random(0)
    boilerplate = random_text(rng, 25)
    bodies = [random_text(rng, 30) for _ in range(4)]
    rows = [
        (1, f"{boilerplate} 2024\n{bodies[0]}\n", None),
        (2, f"{bodies[1]}\n  {boilerplate.upper()}\t7", None),
        (3, f"{boilerplate} 1\nonly three words", None),
        (4, f"{boilerplate} 1\n{bodies[2]}", "elsewhere"),
        *[(doc_id, bodies[3], "elsewhere") for doc_id in (5, 6, 7, 7)],
    ]
    results = run_quality_rules(spark, rows, line_documents=2)
    assert [(row.clean_text, row.base_failed, row.kept) for row in results] == [
        (f"{bodies[0]}\n", False, True),
        (bodies[1], False, True),
        ("only three words", False, False),
        (rows[3][1], False, True),
        *[(bodies[3], False, True)] * 4,
    ]
    assert {row.document.kept for row in results} == {"extra"}
    assert all(
        row.kept
        for row in run_quality_rules(spark, rows, line_documents=2, line_share=1.0)
    )


def test_computes_metrics_for_edge_case_and_long_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    texts = [
        None,
        "a|b é<>\n\n\na|b é<>",
        "x " * 8,
        "x " * 9,
        f"{long_text} {long_text[:26]}",
    ]
    results = run_quality_rules(spark, zip([None, 1, 2, 3, 4], texts))
    assert [row[1:8] for row in results[:4]] == [
        (0, 0, 0, 0, 0, True, False),
        (4, 12, 6, 1, 0, True, False),
        (8, 8, 0, 0, 0, True, False),
        (9, 9, 0, 0, 9, True, False),
    ]
    assert (results[4].n_words, results[4].n_repeat_words, results[4].kept) == (
        100_009,
        18,
        True,
    )


def test_quality_filter_splits_text_once_and_uses_no_python_udfs(spark):
    filtered_df = (
        assess_quality(make_documents(spark, [(1, "a")]))
        .where("kept")
        .select("clean_text")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("#*$%") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark, []) == []
