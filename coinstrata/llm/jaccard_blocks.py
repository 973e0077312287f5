"""Blocking and task assignment for the Jaccard join.

Potentially similar texts form a *group*, which is split into *blocks* of bounded size. A *block
pair* compares a probe block with an indexed host block, and a *tile* is a host block with as many
probe blocks as fit in one task. Any grouping is correct; a good one co-locates similar texts and so
needs few block pairs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.reuse import Materializer
from coinstrata.operators.skew import (
    join_salted,
    salt,
    get_shuffle_partitions,
    with_group_aggregate,
)

_SMALL_BLOCKS_PER_BLOCK = 6
# Texts in the same subgroup (the "party" column) need no comparison, unless they are unassigned.
# A large component uses the ID of one of its texts as its subgroup ID.
_UNASSIGNED_SUBGROUP = -1
_COMPARED_SUBGROUP = -2
_GROUP_KEY = ["anchor", "party"]


def assign_anchors(prefixes: DataFrame) -> DataFrame:
    """Assign each text an ``anchor``: the smallest ID of a text sharing a prefix shingle."""
    postings = prefixes.select("original", "size", F.explode("prefix").alias("shingle"))
    with_leaders = with_group_aggregate(
        postings,
        ["shingle"],
        "leader",
        F.min,
        F.col("original"),
        spread_by=["original"],
    )
    anchors = with_leaders.groupBy("original", "size").agg(
        F.min("leader").alias("anchor")
    )
    return anchors.withColumn("party", F.lit(_UNASSIGNED_SUBGROUP).cast("long"))


def regroup_by_components(
    assignments: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Regroup texts by the connected ``components`` found in the ``scouting_visits`` pass.

    A component larger than a small block becomes its own subgroup. Of the remaining texts, those
    with ``piece`` 0 have all been compared with each other and also form one subgroup.
    """
    labelled = assignments.join(
        components.withColumnRenamed("node", "original"), "original", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "original"))
    with_totals = with_group_aggregate(
        labelled, ["component"], "total", F.sum, F.col("size"), spread_by=["original"]
    )
    large_component = F.when(
        F.col("total") * _SMALL_BLOCKS_PER_BLOCK > block_shingles, F.col("component")
    )
    return with_totals.select(
        "original",
        "size",
        large_component.otherwise(F.col("anchor")).alias("anchor"),
        large_component.when(F.col("piece") == 0, _COMPARED_SUBGROUP)
        .otherwise(_UNASSIGNED_SUBGROUP)
        .alias("party"),
    )


def assign_blocks(grouped: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each text to a ``block``, identified by its group key and a salt (``piece``).

    A group too large for one block is split into smaller blocks than the size limit requires, so
    that there are enough block pairs to use every shuffle partition.
    """
    with_totals = with_group_aggregate(
        grouped, _GROUP_KEY, "total", F.sum, F.col("size"), spread_by=["original"]
    )
    full_blocks = F.col("total") / block_shingles
    target_blocks = F.lit(math.sqrt(get_shuffle_partitions(grouped.sparkSession)))
    n_blocks = F.greatest(
        full_blocks, F.least(full_blocks * _SMALL_BLOCKS_PER_BLOCK, target_blocks)
    )
    return (
        with_totals.withColumn("piece", salt(["original"], F.ceil(n_blocks)))
        .withColumn("block", F.xxhash64(*_GROUP_KEY, "piece"))
        .drop("total")
    )


def aggregate_blocks(prefixes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per block, with its total ``size`` and distinct ``prefix`` shingles."""
    return (
        prefixes.drop("size")
        .join(assignments, "original")
        .groupBy("block", *_GROUP_KEY, "piece")
        .agg(
            F.sum("size").alias("size"),
            F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("prefix"),
        )
    )


def all_visits(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and with every larger block that shares a prefix shingle."""
    return _pair_with_larger_blocks(
        _explode_postings(blocks), blocks, ["shingle"]
    ).union(_self_pair_blocks(blocks))


def scouting_visits(blocks: DataFrame) -> DataFrame:
    """Return the block pairs for the first pass.

    The groups' first blocks are paired as in ``all_visits``. Every other block is paired with
    itself and with its parent in a binary tree over its group's blocks.
    """
    is_first = F.col("piece") == 0
    parent = F.xxhash64(*_GROUP_KEY, F.shiftright("piece", 1)).alias("host")
    child_blocks = blocks.filter(~is_first)
    hosts = blocks.select(F.col("block").alias("host"))
    tree_pairs = child_blocks.select(parent, "block", "size").join(
        hosts, "host", "left_semi"
    )
    return (
        all_visits(blocks.filter(is_first))
        .union(tree_pairs)
        .union(_self_pair_blocks(child_blocks))
    )


def visits_across_parties(blocks: DataFrame) -> DataFrame:
    """Return the block pairs of ``all_visits`` that can still merge two components.

    A probe block is joined first to the other subgroups containing its shingle, and only then to
    their blocks, so block pairs within a large component are never generated.
    """
    is_unassigned = F.col("party") == _UNASSIGNED_SUBGROUP
    postings = _explode_postings(blocks)
    subgroups = postings.select(
        "shingle", F.col("party").alias("host_party")
    ).distinct()
    probes = join_salted(postings, subgroups, ["shingle"], spread_by=["block"]).filter(
        is_unassigned | (F.col("party") != F.col("host_party"))
    )
    cross_block_pairs = _pair_with_larger_blocks(
        probes, blocks, ["shingle", "host_party"]
    )
    return cross_block_pairs.union(_self_pair_blocks(blocks.filter(is_unassigned)))


def seat(block_pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each ``block`` to its tasks, which are keyed by ``host`` block and ``tile`` number."""
    host_first_window = Window.partitionBy("host").orderBy(
        F.col("block") != F.col("host"), "block"
    )
    preceding_size = F.sum("size").over(host_first_window) - F.col("size")
    tile = F.floor(preceding_size * _SMALL_BLOCKS_PER_BLOCK / block_shingles)
    return (
        block_pairs.withColumn("tile", tile)
        .select("host", "tile", F.explode(F.array("host", "block")).alias("block"))
        .distinct()
    )


def _explode_postings(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", "size", "party", F.explode("prefix").alias("shingle"))


def _pair_with_larger_blocks(
    probes: DataFrame, blocks: DataFrame, keys: list[str]
) -> DataFrame:
    hosts = _explode_postings(blocks).toDF("host", "host_size", "host_party", "shingle")
    is_smaller = F.struct("size", "block") < F.struct(
        F.col("host_size").alias("size"), F.col("host").alias("block")
    )
    candidate_pairs = join_salted(probes, hosts, keys, spread_by=["block"])
    return candidate_pairs.filter(is_smaller).select("host", "block", "size").distinct()


def _self_pair_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select(F.col("block").alias("host"), "block", "size")
