"""Parquet tables with atomic writes.

Every write is an ordinary Spark write into a new, numbered load folder::

    silver/prices/load=00000007.5c1e09ab-append/ingestion_date=2025-02-24/part-....parquet
    silver/prices/load=00000007.5c1e09ab-append/_SUCCESS

Readers only see committed loads, i.e. folders with a ``_SUCCESS`` marker. These are never renamed,
modified or deleted, so a failed job leaves the table unchanged and a DataFrame remains a consistent
snapshot as later loads arrive. The code after the load number is generated on the first write and
distinguishes a rebuilt table from its predecessor. Concurrent writers are not supported.
"""

import datetime as dt
import re
import uuid
from collections.abc import Callable, Collection
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.operators.dates import distinct_dates, filter_by_dates
from coinstrata.schemas import STRING, build_schema
from coinstrata.sources.folders import is_file, list_names, read_file, write_file

FEW_DATES = 8
LOAD = "load"

Compactor = Callable[[DataFrame], DataFrame]

_LOAD_FOLDER = re.compile(r"load=(\d+)\.?(\w*)-(append|replace)(?:-from-(.+)|-(.+))?")


class ColumnTypeError(ValueError):
    """Raised when an incoming column's type conflicts with the stored schema."""


class _Load(NamedTuple):
    folder: str
    number: int
    table_code: str
    mode: str
    built_from: str | None
    batch: str | None


class _LoadFolders:
    """Base class for tables stored as a sequence of load folders.

    Passing a ``batch`` ID makes a write idempotent. Alternatively, ``built_from`` records the
    :meth:`state` of the source table, for lineage only.

    ``settle`` enables merge-on-read, so appended rows can supersede earlier ones. It is applied to
    reads that span multiple loads, and its input has a ``load`` column that sorts in write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        settle: Compactor | None = None,
    ):
        self.spark = spark
        self.path = path
        self._declared = schema
        self._settle = settle
        self._finished_contents: dict[str, list[str]] = {}
        self._file_schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._finished_loads())

    def version(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        return max((load.number for load in self._finished_loads()), default=0)

    def state(self) -> str:
        """Return an ID for the current snapshot that is unique even across table rebuilds."""
        loads = self._finished_loads()
        return f"{loads[-1].number}.{loads[-1].table_code}" if loads else "0.none"

    def built_from(self) -> str | None:
        """Return the source table state recorded by the latest write, if any."""
        return next(
            (load.built_from for load in reversed(self._finished_loads())), None
        )

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [load.batch for load in self._finished_loads() if load.batch]

    def _all_loads(self) -> list[_Load]:
        matches = map(_LOAD_FOLDER.fullmatch, list_names(self.spark, self.path))
        return [
            _Load(f"{self.path}/{match[0]}", int(match[1]), *match.groups()[1:])
            for match in matches
            if match
        ]

    def _finished_loads(self) -> list[_Load]:
        loads = self._all_loads()
        for folder in {load.folder for load in loads} - self._finished_contents.keys():
            if "_SUCCESS" in (names := list_names(self.spark, folder)):
                self._finished_contents[folder] = names
        return [load for load in loads if load.folder in self._finished_contents]

    def _earlier_folders(self) -> list[str]:
        version = self.version()
        return [load.folder for load in self._all_loads() if load.number < version]

    def _file_schema(self, load_folder: str, sample_path: str) -> StructType:
        """Infer a load's schema from ``sample_path``. All files in a load share one schema."""
        if load_folder not in self._file_schemas:
            self._file_schemas[load_folder] = self.spark.read.parquet(
                sample_path
            ).schema
        return self._file_schemas[load_folder]

    def _no_rows(self, schema: StructType | None) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        # The filter tells the optimizer the relation is empty, so it can prune unions and joins.
        return self.spark.createDataFrame([], schema).filter(F.lit(False))

    def _scan_folders(self, folders: tuple[str, ...], schema: StructType) -> DataFrame:
        read_schema = build_schema(schema, **{LOAD: STRING})
        if not folders:
            return self._no_rows(read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*read_schema.names)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        batch: str | None,
        built_from: str | None,
        *partition_by: str,
    ) -> int:
        if batch and batch in self.batches():
            return 0
        existing_loads = self._all_loads()
        load_number = max((load.number for load in existing_loads), default=0) + 1
        table_code = (
            existing_loads[-1].table_code if existing_loads else uuid.uuid4().hex[:8]
        )
        suffix = f"-{batch}" if batch else f"-from-{built_from}" if built_from else ""
        folder = f"{self.path}/{LOAD}={load_number:08d}.{table_code}-{mode}{suffix}"
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(*partition_by).parquet(folder)
        self._file_schemas[folder] = df.schema
        return observation.get["rows"]


class Table(_LoadFolders):
    """A table that is read and overwritten in full, such as a dimension or a report."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame with the declared schema if unwritten."""
        folders = self.folders()
        if not folders:
            return self._no_rows(self._declared)
        schema = self._file_schema(folders[0], folders[0])
        if len(folders) == 1:
            return self.spark.read.schema(schema).parquet(*folders)
        df = self._scan_folders(folders, schema)
        return (self._settle(df) if self._settle else df).select(*schema.names)

    def folders(self) -> tuple[str, ...]:
        """Return the folders of the latest overwrite and all subsequent appends."""
        loads = self._finished_loads()
        start = max(
            (i for i, load in enumerate(loads) if load.mode == "replace"), default=0
        )
        return tuple(load.folder for load in loads[start:])

    def overwrite(
        self,
        df: DataFrame,
        *partition_by: str,
        batch: str | None = None,
        built_from: str | None = None,
    ) -> int:
        """Overwrite the data and schema. ``df`` may be derived from this table."""
        return self._write(df, "replace", batch, built_from, *partition_by)

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append rows matching the table schema and return the number written."""
        return self._write(df, "append", batch, None)

    def compact(self) -> None:
        """Compact the table into one load if appended rows outnumber those of the base load."""
        if len(folders := self.folders()) > 1:
            df = self._scan_folders(folders, self._file_schema(folders[0], folders[0]))
            if _find_groups_to_compact(df).collect():
                self.overwrite(self.read())

    def superseded_folders(self) -> list[str]:
        """Return the folders that new reads no longer need, for a retention job to delete."""
        return sorted(set(self._earlier_folders()) - set(self.folders()))


class DatedTable(_LoadFolders):
    """A date-partitioned table that supports appends and partition overwrites.

    Writes may add columns, which are null for older rows. By default, writes ``rebalance`` the data
    so that a small partition produces one file and a large one is split across tasks. This shuffle
    can be skipped when no task holds rows from more than ``FEW_DATES`` dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "ingestion_date",
        settle: Compactor | None = None,
    ):
        super().__init__(spark, path, schema, settle)
        self.date_column = date_column
        # Committed folders are immutable, so repeated reads can reuse the file listing.
        self._scan = lru_cache(maxsize=2)(self._scan_folders)

    def dates(self) -> set[dt.date]:
        """Return the partition dates, using only the folder names."""
        return set(self._loads_by_date())

    def dates_written_after(self, version: int) -> set[dt.date]:
        """Return the dates appended to or overwritten after ``version``."""
        loads_by_date = self._loads_by_date()
        return {
            date for date, loads in loads_by_date.items() if loads[-1].number > version
        }

    def dates_changed_since(self, state: str) -> set[dt.date]:
        """Return the dates written since ``state``, or all dates if the table was rebuilt."""
        version, _, table_code = state.partition(".")
        is_same_table = table_code == self.state().partition(".")[2]
        return self.dates_written_after(int(version) if is_same_table else 0)

    def schema(self) -> StructType:
        """Return the declared schema, extended with any columns added by writes."""
        for load in reversed(self._finished_loads()):
            if dates := self._dates_of(load):
                sample_path = self._date_folder(load, dates[0])
                return _merge_schemas(
                    self._declared, self._file_schema(load.folder, sample_path)
                )
        return self._declared

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions."""
        by_date = self._loads_by_date(dates)
        schema = self.schema()
        to_merge = {
            date: loads
            for date, loads in by_date.items()
            if self._settle and len(loads) > 1
        }
        passthrough = {
            date: loads for date, loads in by_date.items() if date not in to_merge
        }
        df = self._scan(self._date_folders(passthrough), schema).drop(LOAD)
        if not to_merge:
            return df
        merged_df = self._settle(self._scan(self._date_folders(to_merge), schema))
        return df.union(merged_df.select(*schema.names))

    def read_unsettled(self, dates: Collection[dt.date]) -> DataFrame:
        """Read ``dates`` without merging, keeping superseded rows and the ``load`` column."""
        return self._scan(self._date_folders(self._loads_by_date(dates)), self.schema())

    def appends(self) -> list[int]:
        """Return the versions created by appends, including those since compacted."""
        return [load.number for load in self._finished_loads() if load.mode == "append"]

    def read_appends(self, versions: Collection[int]) -> DataFrame:
        """Read the rows added by the given versions from :meth:`appends`."""
        loads = [load for load in self._finished_loads() if load.number in versions]
        folders = (
            self._date_folder(load, date)
            for load in loads
            for date in self._dates_of(load)
        )
        return self._scan(tuple(folders), self.schema()).drop(LOAD)

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        *,
        built_from: str | None = None,
        rebalance: bool = True,
    ) -> int:
        """Append ``df`` and return the number of rows written."""
        aligned_df = self._aligned(df, rebalance)
        return self._write(aligned_df, "append", batch, built_from, self.date_column)

    def replace_dates(
        self, df: DataFrame, *, built_from: str | None = None, rebalance: bool = True
    ) -> int:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        aligned_df = self._aligned(df, rebalance)
        return self._write(aligned_df, "replace", None, built_from, self.date_column)

    def compact(self, dates: Collection[dt.date] | None = None) -> None:
        """Compact each partition whose appended rows outnumber those of its base load.

        A partition at least doubles between compactions, so the total number of rows rewritten is
        at most twice the number ingested.
        """
        candidates = [
            date for date, loads in self._loads_by_date(dates).items() if len(loads) > 1
        ]
        if candidates:
            to_compact = _find_groups_to_compact(
                self.read_unsettled(candidates), self.date_column
            ).collect()
            if to_compact:
                self.replace_dates(self.read([row[0] for row in to_compact]))

    def superseded_folders(self) -> list[str]:
        """Return the folders that new reads no longer need, for a retention job to delete.

        The latest batch's folder is always retained, because a stream may still replay that batch.
        """
        retained_loads = [
            load for loads in self._loads_by_date().values() for load in loads
        ]
        retained_loads += [load for load in self._finished_loads() if load.batch][-1:]
        return sorted(
            set(self._earlier_folders()) - {load.folder for load in retained_loads}
        )

    def _aligned(self, df: DataFrame, rebalance: bool) -> DataFrame:
        schema = _merge_schemas(self.schema(), df.schema)
        non_null_date = F.coalesce(
            self.date_column,
            F.raise_error(f"a row for {self.path} has no {self.date_column}"),
        )
        aligned_df = add_missing_columns(df, schema).withColumn(
            self.date_column, non_null_date
        )
        aligned_df = aligned_df.select(*schema.names)
        return (
            aligned_df.hint("rebalance", self.date_column) if rebalance else aligned_df
        )

    def _loads_by_date(
        self, dates: Collection[dt.date] | None = None
    ) -> dict[dt.date, list[_Load]]:
        active_loads: dict[dt.date, list[_Load]] = {}
        for load in self._finished_loads():
            for date in self._dates_of(load):
                if load.mode == "replace":
                    active_loads[date] = []
                active_loads.setdefault(date, []).append(load)
        if dates is None:
            return active_loads
        return {date: active_loads[date] for date in active_loads.keys() & dates}

    def _date_folders(self, loads: dict[dt.date, list[_Load]]) -> tuple[str, ...]:
        dates = sorted(loads)
        return tuple(
            self._date_folder(load, date) for date in dates for load in loads[date]
        )

    def _dates_of(self, load: _Load) -> list[dt.date]:
        prefix = f"{self.date_column}="
        return [
            dt.date.fromisoformat(name.removeprefix(prefix))
            for name in self._finished_contents[load.folder]
            if name.startswith(prefix)
        ]

    def _date_folder(self, load: _Load, date: dt.date) -> str:
        return f"{load.folder}/{self.date_column}={date.isoformat()}"


class HistoryBackedTable(DatedTable):
    """A date-partitioned table on top of historical data that is read in place, never copied."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, history: DataFrame
    ):
        super().__init__(spark, path, _merge_schemas(schema, history.schema))
        self._history = history

    def exists(self) -> bool:
        return True

    def dates(self) -> set[dt.date]:
        return self._history_dates | super().dates()

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        history = self._history
        if dates is not None:
            history = filter_by_dates(history, self._history_dates.intersection(dates))
        return super().read(dates).unionByName(history, allowMissingColumns=True)

    def replace_dates(
        self, df: DataFrame, *, built_from: str | None = None, rebalance: bool = True
    ) -> int:
        raise PermissionError(
            f"{self.path} continues a history and can only be appended to"
        )

    @cached_property
    def _history_dates(self) -> set[dt.date]:
        """The historical dates, scanned once and cached in a file since history is immutable."""
        cache_path = f"{self.path}/_history_dates"
        if not is_file(self.spark, cache_path):
            dates = " ".join(map(str, sorted(distinct_dates(self._history))))
            write_file(self.spark, cache_path, dates.encode())
        return set(
            map(
                dt.date.fromisoformat,
                read_file(self.spark, cache_path).decode().split(),
            )
        )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append a typed null column for each field in ``schema`` that is missing from ``df``."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [field for field in schema if field.name.lower() not in existing_columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def _find_groups_to_compact(df: DataFrame, *group_by: str) -> DataFrame:
    """Return groups whose later loads total more rows than the first. Reads no data columns."""
    counts = df.groupBy(*group_by, LOAD).count().groupBy(*group_by)
    return counts.agg(
        (F.sum("count") > 2 * F.min_by("count", LOAD)).alias("due")
    ).filter("due")


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Extend ``stored`` with the new columns in ``incoming``, matching names case-insensitively."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored
    }
    new_columns = {}
    for field in incoming:
        expected = stored_types.get(field.name.lower())
        actual = field.dataType.simpleString()
        if expected is None:
            new_columns[field.name] = field.dataType
        elif expected != actual:
            raise ColumnTypeError(
                f"column {field.name} is stored as {expected}, not {actual}"
            )
    return build_schema(stored, **new_columns)
