import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.sources.feeds import create_append_feed
from coinstrata.sources.tables import (
    ColumnTypeError,
    HistoryBackedTable,
    DatedTable,
    Table,
)
from tests.builders import day, make_df
from tests.compare import assert_rows

NOTES_SCHEMA = schemas.build_schema(ingestion_date=schemas.DATE, note=schemas.STRING)


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA)


def create_notes_df(spark, *entries):
    rows = [
        {"ingestion_date": day(day_offset), "note": note}
        for day_offset, note in entries
    ]
    return make_df(spark, rows, NOTES_SCHEMA)


def reopen_table(table):
    return type(table)(table.spark, table.path, NOTES_SCHEMA)


def simulate_incomplete_write(df, path, *partition_cols):
    """Write data files without a _SUCCESS marker, as if the job failed just before creating it."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy(*partition_cols).parquet(path)


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.dates() == set()
    assert table.read().schema == NOTES_SCHEMA
    assert table.read().collect() == []


def test_appends_accumulate_and_replace_overwrites_only_matching_partitions(
    spark, table
):
    assert table.append(create_notes_df(spark, (0, "a"), (1, "b"))) == 2
    assert table.append(create_notes_df(spark, (0, "c"), (1, "d"))) == 2
    before_df = table.read()
    assert table.replace_dates(create_notes_df(spark, (1, "e"))) == 1
    assert_rows(
        reopen_table(table).read(), [(day(0), "a"), (day(0), "c"), (day(1), "e")]
    )
    assert before_df.count() == 4


def test_read_by_date_prunes_other_partitions(spark, table):
    table.append(create_notes_df(spark, (0, "a"), (1, "b"), (1, "c")))
    [file] = table.read([day(1), day(7)]).inputFiles()
    assert f"ingestion_date={day(1)}" in file


def test_incomplete_write_is_ignored(spark, table):
    table.append(create_notes_df(spark, (0, "kept")))
    uncommitted_df = create_notes_df(spark, (0, "half"), (1, "half"))
    simulate_incomplete_write(
        uncommitted_df, f"{table.path}/load=00000002-replace", "ingestion_date"
    )
    assert reopen_table(table).dates() == {day(0)}
    table.append(create_notes_df(spark, (1, "whole")))
    assert_rows(reopen_table(table).read(), [(day(0), "kept"), (day(1), "whole")])


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 60_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    table = Table(spark, str(tmp_path))
    assert table.overwrite(df) == 60_000
    assert table.read().count() == table.read().distinct().count() == 60_000


def test_append_is_idempotent_per_batch_id(spark, table):
    assert table.append(create_notes_df(spark, (0, "a")), "stream-1") == 1
    assert reopen_table(table).append(create_notes_df(spark, (0, "a")), "stream-1") == 0
    assert table.append(create_notes_df(spark, (0, "a")), "stream-10") == 1
    assert table.read().count() == 2


def test_compaction_and_retention_preserve_data(spark, table):
    table.append(create_notes_df(spark, (1, "alone")))
    for batch_id in "abc":
        table.append(create_notes_df(spark, (0, batch_id)), batch_id)
    expected_rows = table.read().collect()
    version = table.version()

    table.compact()
    assert table.dates_written_after(version) == {day(0)}
    superseded = table.superseded_folders()
    assert [Path(folder).name[-8:] for folder in superseded] == ["append-a", "append-b"]
    for folder in superseded:
        shutil.rmtree(folder)
    assert reopen_table(table).append(create_notes_df(spark, (0, "c")), "c") == 0
    assert_rows(reopen_table(table).read(), expected_rows)


def test_schema_evolution_fills_missing_column_with_nulls(spark, table):
    table.append(create_notes_df(spark, (0, "old")))
    table.append(create_notes_df(spark, (1, "wide")).withColumn("stars", F.lit(5)))
    table.append(create_notes_df(spark, (2, "narrow again")))
    table.append(create_notes_df(spark))
    expected = [
        (day(0), "old", None),
        (day(1), "wide", 5),
        (day(2), "narrow again", None),
    ]
    assert_rows(reopen_table(table).read(), expected)


@pytest.mark.parametrize("column", ["note", "stars", "STARS"])
def test_column_type_change_raises_before_write(spark, table, column):
    table.append(create_notes_df(spark, (0, "a")).withColumn("stars", F.lit(5)))
    with pytest.raises(ColumnTypeError, match=column):
        reopen_table(table).append(
            create_notes_df(spark, (1, "b")).withColumn(column, F.lit(1.5))
        )
    assert len(list(Path(table.path).iterdir())) == 1


def test_null_ingestion_date_fails_entire_write(spark, table):
    df = make_df(
        spark, [{"ingestion_date": day(0)}, {"ingestion_date": None}], NOTES_SCHEMA
    )
    with pytest.raises(PySparkException, match="has no ingestion_date"):
        table.append(df)
    assert table.dates() == set()


def test_overwrite_replaces_data_and_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.overwrite(create_notes_df(spark, (0, "a"), (1, "b")))
    assert (
        table.overwrite(
            table.read().filter("note = 'b'").select(F.upper("note").alias("x"))
        )
        == 1
    )
    simulate_incomplete_write(
        create_notes_df(spark, (2, "half")), f"{table.path}/load=00000003-replace"
    )
    assert reopen_table(table).read().columns == ["x"]
    assert_rows(reopen_table(table).read(), [("B",)])


def test_history_backed_table_appends_without_copying_history(spark, tmp_path):
    table = HistoryBackedTable(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        create_notes_df(spark, (0, "old"), (1, "old")),
    )
    table.append(create_notes_df(spark, (2, "new")))
    assert table.dates() == {day(0), day(1), day(2)}
    assert_rows(table.read([day(1), day(2)]), [(day(1), "old"), (day(2), "new")])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    with pytest.raises(PermissionError):
        table.replace_dates(create_notes_df(spark, (0, "rewritten")))
    with pytest.raises(ValueError, match="would miss the history"):
        create_append_feed(table)


def test_history_dates_are_scanned_only_once(spark, tmp_path):
    history_df = create_notes_df(spark, (0, "old"))
    assert HistoryBackedTable(
        spark, str(tmp_path), NOTES_SCHEMA, history_df
    ).dates() == {day(0)}
    unreadable_df = history_df.withColumn(
        "ingestion_date", F.raise_error("scanned").cast("date")
    )
    assert HistoryBackedTable(
        spark, str(tmp_path), NOTES_SCHEMA, unreadable_df
    ).dates() == {day(0)}
