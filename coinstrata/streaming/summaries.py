"""Incrementally maintained aggregates that stay exact when later rows supersede earlier ones."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.operators.dates import distinct_dates
from coinstrata.operators.reuse import cached
from coinstrata.operators.top import first_per_key
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import LOAD, DatedTable, Table
from coinstrata.streaming.batches import Source, append_batch, for_each_batch

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveSummary(ABC):
    """A summary of bronze rows that is updated incrementally from a stream.

    - ``extract`` maps bronze rows to the intermediate state kept in the :meth:`evidence` table.
    - ``settle`` deduplicates or merges state rows. It must also accept its own output as input.
    - ``summarize`` aggregates the merged state into summary rows. Columns prefixed with an
      underscore are persisted but dropped from the results.
    - ``coin_day`` lists the coin and date key columns of the state.

    Each micro-batch looks up the existing state for its own keys and persists the changes.
    """

    name: str
    extract: Transform
    settle: Transform
    summarize: Transform
    coin_day: Sequence[str]

    def of(self, bronze_df: DataFrame) -> DataFrame:
        """Compute the summary over a full bronze table in batch mode."""
        return _drop_internal_columns(self._summary_of(bronze_df))

    def read(self, lake: Lake) -> DataFrame:
        """Read the stored summary of all data streamed so far."""
        return _drop_internal_columns(self.table(lake).read())

    def evidence(self, lake: Lake) -> DatedTable:
        """Return the intermediate state table, which is merged on read."""
        path, schema = self._layout(lake, "evidence", self.extract)
        return DatedTable(lake.spark, path, schema, self.coin_day[1], self.settle)

    @abstractmethod
    def table(self, lake: Lake) -> Table | DatedTable:
        """Return the table that stores the summary."""

    def follow(
        self, lake: Lake, source: Source, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the stored summary from bronze rows."""
        state_table = self.evidence(lake)
        summary_table = self.table(lake)
        keys = list(self.coin_day)

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            if batch_id in state_table.batches():
                return
            with cached(self.settle(self.extract(batch_df))) as updates_df:
                if not (dates := distinct_dates(updates_df, state_table.date_column)):
                    return
                state_df = state_table.read_unsettled(dates).drop(LOAD)
                existing_df = state_df.join(
                    updates_df.select(*keys).distinct(), keys, "left_semi"
                )
                before_df = self.summarize(self.settle(existing_df))
                after_df = self.summarize(
                    self.settle(existing_df.unionByName(updates_df))
                )
                self._restate(summary_table, before_df, after_df, batch_id)
                # Commit state last so that a partially processed batch can be replayed safely.
                append_batch(state_table, updates_df, batch_id)

        return for_each_batch(lake, self.name, source, process_batch, interval)

    @abstractmethod
    def _restate(
        self,
        table: Table | DatedTable,
        before_df: DataFrame,
        after_df: DataFrame,
        batch_id: str,
    ) -> None:
        """Update the summary idempotently from the old and new aggregates of a batch's keys."""

    def _summary_of(self, bronze_df: DataFrame) -> DataFrame:
        return self.summarize(self.settle(self.extract(bronze_df)))

    def _layout(
        self, lake: Lake, table_name: str, transform: Transform
    ) -> tuple[str, StructType]:
        schema = transform(lake.spark.createDataFrame([], schemas.BRONZE)).schema
        return f"{lake.root}/live/{self.name}/{table_name}", schemas.build_schema(
            schema
        )


@dataclass(frozen=True)
class DailySummary(LiveSummary):
    """Daily totals, stored in one small table and updated by applying deltas.

    ``add_up`` merges summary rows using :func:`signed_sum`.
    """

    add_up: Transform

    def table(self, lake: Lake) -> Table:
        return Table(lake.spark, *self._layout(lake, "summary", self._summary_of))

    def _restate(
        self, table: Table, before_df: DataFrame, after_df: DataFrame, batch_id: str
    ) -> None:
        additions_df = table.read().unionByName(after_df).withColumn("_sign", F.lit(1))
        totals_df = self.add_up(
            additions_df.unionByName(before_df.withColumn("_sign", F.lit(-1)))
        )
        table.overwrite(totals_df.hint("rebalance"), batch=batch_id)


class CoinDaySummary(LiveSummary):
    """A summary with one row per coin and date. Changes are appended and the last write wins."""

    def table(self, lake: Lake) -> DatedTable:
        path, schema = self._layout(lake, "summary", self._summary_of)
        return DatedTable(
            lake.spark, path, schema, self.coin_day[1], self._last_written
        )

    def _restate(
        self,
        table: DatedTable,
        before_df: DataFrame,
        after_df: DataFrame,
        batch_id: str,
    ) -> None:
        # The source resends stale quotes; skip unchanged rows to avoid writing to old partitions.
        with cached(after_df.subtract(before_df)) as changed_df:
            if changed_df.count():
                append_batch(table, changed_df, batch_id)

    def _last_written(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.coin_day, [F.desc(LOAD)])


def signed_sum(column: str) -> Column:
    """Sum ``column`` weighted by ``_sign``, so ``DailySummary.add_up`` retracts replaced values."""
    return F.sum(F.col(column) * F.col("_sign")).alias(column)


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in df.columns if not name.startswith("_")))
