from coinstrata.llm.line_dedup import LineIndex, line_hashes, remove_frequent_lines
from tests.compare import assert_rows
from tests.llm.corpus import make_documents


def test_removes_frequent_lines_and_counts_each_document_once(spark):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, "Menu\ntwice\n\nÉ"),
        (1, "Menu\ntwice\n\nÉ"),
        (2, " MENU\r\ntwice\ntwice\n\né"),
        (None, "menu"),
        (3, f"\nÉ\n{long_text}\nmenu"),
        (4, None),
    ]
    assert_rows(
        remove_frequent_lines(make_documents(spark, rows), min_documents=3, batches=2),
        [
            *[(1, 4, 1, "twice\n\nÉ")] * 2,
            (2, 5, 1, "twice\ntwice\n\né"),
            (None, 1, 1, ""),
            (3, 50_003, 1, f"\nÉ\n{long_text}"),
            (4, 1, 0, ""),
        ],
    )


def test_runs_are_compacted_by_level_and_persist_after_reopening(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=2, fanout=2)

    (tmp_path / "level3-batches0-7-buckets8-unfinished").mkdir()
    run_levels = []
    for doc_id in range(5):
        batch = make_documents(spark, [(doc_id, f"shared\nown {doc_id}")])
        open_index().add(line_hashes(batch))
        run_levels.append([run.level for run in open_index().runs()])
    assert run_levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert spark.read.parquet(str(tmp_path / open_index().runs()[-1].name)).count() == 1
    assert_rows(open_index().strip(batch, line_hashes(batch)), [(4, 2, 1, "own 4")])
    assert (
        "Exchange"
        not in open_index().frequent()._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(
        table.name.startswith("coinstrata_") for table in spark.catalog.listTables()
    )


def test_sums_counts_across_runs_before_and_after_compaction(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=2, fanout=3)
    frequent_line_counts = []
    for doc_id in range(3):
        index.add(line_hashes(make_documents(spark, [(doc_id, "shared")])))
        frequent_line_counts.append(len(index.frequent().collect()))
    assert frequent_line_counts == [0, 1, 1]
    [run] = index.runs()
    assert_rows(
        spark.read.parquet(str(tmp_path / run.name)).select("documents"), [(3,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_frequent_lines(make_documents(spark, []), batches=3).collect() == []
