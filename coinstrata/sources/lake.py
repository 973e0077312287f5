"""Table layout of the data lake under a root folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coinstrata import schemas
from coinstrata.layers.silver import resettle
from coinstrata.sources.folders import create_scratch_folder
from coinstrata.sources.tables import LOAD, HistoryBackedTable, DatedTable, Table


class Lake:
    """The tables under ``root``. Each is created on its first write.

    ``history`` is existing raw data in the bronze schema. If given, the bronze table extends it
    without copying it, and the same history must be passed every time the lake is opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: DataFrame | None = None
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")
        if history is None:
            self.bronze = DatedTable(spark, f"{root}/bronze/prices", schemas.BRONZE)
        else:
            self.bronze = HistoryBackedTable(
                spark, f"{root}/bronze/prices", schemas.BRONZE, history
            )
        self.rejected_responses = DatedTable(
            spark, f"{root}/bronze/rejected_responses", schemas.REJECTED_RESPONSE
        )
        self.corrections = DatedTable(
            spark, f"{root}/bronze/corrections", schemas.BRONZE
        )
        self.silver = DatedTable(
            spark,
            f"{root}/silver/prices",
            schemas.SILVER,
            settle=partial(resettle, order=LOAD),
        )
        self.screened_quotes = Table(spark, f"{root}/silver/screened_quotes")
        self.dim_coin = Table(spark, f"{root}/gold/dim_coin", schemas.DIM_COIN)
        self.dim_date = Table(spark, f"{root}/gold/dim_date", schemas.DIM_DATE)
        self.fact_prices = DatedTable(
            spark, f"{root}/gold/fact_prices", schemas.FACT_PRICES
        )

    @classmethod
    def temporary(cls, spark: SparkSession, history: DataFrame | None = None) -> "Lake":
        """Create a lake in a shared scratch folder that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark), history)

    def layer_tables(self) -> dict[str, Table | DatedTable]:
        """Return the five tables written by a refresh, in write order."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "dim_coin": self.dim_coin,
            "dim_date": self.dim_date,
            "fact_prices": self.fact_prices,
        }

    def create_views(self) -> None:
        """Register the current state of each layer table as a temp view of the same name."""
        for name, table in self.layer_tables().items():
            table.read().createOrReplaceTempView(name)

    def report(self, name: str) -> Table:
        """Return the table for a stored result, such as a dashboard visual."""
        return Table(self.spark, f"{self.root}/reports/{name}")
