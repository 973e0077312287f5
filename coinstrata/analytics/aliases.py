"""Group coins that ever shared a name or ticker, such as clones, migrations and merged names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.market import normalize_symbol
from coinstrata.operators.components import connected_components
from coinstrata.operators.reuse import materialize
from coinstrata.operators.skew import with_group_aggregate


def alias_groups(bronze: DataFrame) -> DataFrame:
    """Return each coin with the minimum coin id and the size of its connected component.

    Coins sharing a name or ticker are linked only to the smallest id among them, so a common
    name adds just one edge per coin. Null and empty values create no edges.
    """
    coin_labels = materialize(
        bronze.select(F.col("id").alias("coin_id"), "name", "symbol")
        .distinct()
        .withColumn("symbol", normalize_symbol(F.col("symbol")))
    )
    unpivoted_labels = coin_labels.unpivot(
        "coin_id", ["name", "symbol"], "kind", "label"
    )
    edges = with_group_aggregate(
        unpivoted_labels.filter(F.col("label") != ""),
        ["kind", "label"],
        "first_bearer",
        F.min,
        F.col("coin_id"),
        spread_by=["coin_id"],
    )
    components = with_group_aggregate(
        connected_components(edges.select("coin_id", "first_bearer")),
        ["component"],
        "followers",
        F.sum,
        F.lit(1),
        spread_by=["node"],
    )
    # Coins default to singleton groups. Each non-root node emits a row for itself and its root.
    singletons = coin_labels.selectExpr(
        "coin_id", "coin_id AS component", "0 AS followers"
    )
    members = components.withColumn(
        "coin_id", F.explode(F.array("node", "component"))
    ).drop("node")
    return (
        singletons.unionByName(members)
        .groupBy("coin_id")
        .agg(
            F.min("component").alias("group_id"),
            (F.max("followers") + 1).alias("group_size"),
        )
    )
