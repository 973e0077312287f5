"""Source mixing to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count within the cap, the mix uses
those with the lowest relative entropy from sampling every document once. They have the form
``min(cap, exp(tilt * size))`` with one tilt per source: the fewest documents change when long ones
account for most of the adjustment. Newton's method finds the tilts that minimise the convex dual,
and the rates are then rounded to integer copy counts.

Documents with the same source and size are interchangeable, so the solver runs on their histogram.
"""

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.llm.batches import prepare_workers
from coinstrata.llm.columns import null_safe_key, text_or_empty, word_count
from coinstrata.operators.reuse import Materializer, materialize, workspace
from coinstrata.operators.skew import get_shuffle_partitions

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6
_DRAW_BITS = 40
_PIECE_KEY = ["group", "size", "piece"]


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get a weight of 0."""
    source = F.col("source")
    cases = [
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in weights]), rank % len(weights))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mix of ``budget`` times the corpus word count.

    ``weight`` is evaluated on one row per ``source``. The budget is allocated by weight. Each
    source is capped at ``max_copies`` times its size, and any excess goes to the other sources.

    Returns ``doc_id``, ``size`` in words, the ``source_size`` and ``target`` of its source, the
    tilted ``rate``, ``copies``, and the full input row as the struct ``document``. ``copies`` is
    the rate rounded up or down. A source deviates from its target by at most half its longest
    document, usually by a few words. The result is deterministic for the same rows and seed.

    A null source is treated as its own source. Null or empty text has size 0 and no copies.
    Duplicate rows are treated as separate documents.
    """
    spark = documents.sparkSession
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    # Each piece is a hash range, so row order within a size is independent of the piece count.
    rows = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        "source",
        null_safe_key(F.col("source")).alias("group"),
        word_count(text_or_empty()).alias("size"),
        sample_hash.alias("draw"),
        F.shiftright(sample_hash * get_shuffle_partitions(spark), _DRAW_BITS).alias(
            "piece"
        ),
    )
    with workspace(spark) as materializer:
        piece_counts = materializer(
            rows.groupBy("source", *_PIECE_KEY).agg(F.count("*").alias("in_piece"))
        )
        histogram = materializer(
            piece_counts.groupBy("source", "group", "size").agg(
                F.sum("in_piece").alias("documents")
            )
        )
        targets = _compute_source_targets(histogram, weight, budget, max_copies)
        tilts = _solve_dual(histogram.drop("source"), targets, max_copies, materializer)
        running_count = F.sum("in_piece").over(
            Window.partitionBy("group", "size").orderBy("piece")
        )
        piece_offsets = piece_counts.select(
            *_PIECE_KEY, (running_count - F.col("in_piece")).alias("before")
        )
        rounded = _round_rates(histogram, tilts, max_copies)
        quotas = materialize(piece_offsets.join(rounded, ["group", "size"]))
    rank_in_piece = F.row_number().over(
        Window.partitionBy(*_PIECE_KEY).orderBy("draw", "doc_id")
    )
    is_rounded_up = F.col("before") + rank_in_piece <= F.col("rounded_up")
    return rows.join(quotas, _PIECE_KEY).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "rate",
        (F.floor("rate") + is_rounded_up.cast("long")).alias("copies"),
        "document",
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each input row of a ``plan_mix`` result per copy."""
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return plan.select("document", F.explode(copies)).select("document.*")


def _compute_source_targets(
    histogram: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling, using window functions on one row per source.

    Sources reach their cap in order of capacity per unit weight. For each source, assuming all
    earlier sources are capped gives a candidate level (words per unit weight) for the rest. The
    true level is the maximum of these candidates.
    """
    sources = (
        histogram.groupBy("source", "group")
        .agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size"),
            F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        )
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
    )
    weight = F.col("weight")
    size = F.col("source_size")
    capacity = F.when(weight > 0, size * float(max_copies)).otherwise(0.0)
    running_window = Window.orderBy(F.try_divide(capacity, weight), "group")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum(size).over(full_window) - (
        F.sum(capacity).over(running_window) - capacity
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    ).select(
        "group",
        "source_size",
        "shortest",
        F.least(capacity, weight * level).alias("target"),
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(F.least(F.exp(exponent), F.lit(float(max_copies))))
    )


def _solve_dual(
    histogram: DataFrame,
    targets: DataFrame,
    max_copies: int,
    materializer: Materializer,
) -> DataFrame:
    """Solve for each source's ``tilt``, with one aggregation over the histogram per Newton step.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal.
    Steps use the log of the expected word count, which is nearly linear in the tilt. The cap makes
    it non-smooth, so the solver falls back to bisection if a step would leave the root's bracket.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    expected_words = F.col("words")
    constant_cols = ["group", "source_size", "target"]
    min_exponent = (
        F.least(F.log(F.try_divide(target, F.col("source_size"))), F.lit(0.0)) - 1
    )
    state = targets.select(
        *constant_cols,
        F.lit(0.0).alias("tilt"),
        (min_exponent / F.col("shortest")).alias("low"),
        ((math.log(max_copies) + 1) / F.col("shortest")).alias("high"),
    )
    rate = _sampling_rate(max_copies)
    bin_words = rate * F.col("size") * F.col("documents")
    curvature = F.when(rate < max_copies, bin_words * F.col("size"))
    has_converged = F.abs(expected_words - target) <= F.greatest(
        target * _RELATIVE_TOLERANCE, F.lit(0.25)
    )
    low = F.when(expected_words < target, tilt).otherwise(F.col("low"))
    high = F.when(expected_words > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.log(F.try_divide(target, expected_words)) * F.try_divide(
        expected_words, F.col("hessian")
    )
    next_tilt = (
        F.when(has_converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        state = materializer(
            histogram.join(state, "group")
            .groupBy(*constant_cols, "tilt", "low", "high")
            .agg(F.sum(bin_words).alias("words"), F.sum(curvature).alias("hessian"))
            .withColumns(
                {"solved": has_converged, "tilt": next_tilt, "low": low, "high": high}
            )
        )
        if state.where(~F.col("solved")).isEmpty():
            # Round to single precision to mask differences caused by summation order.
            return state.select(
                *constant_cols, tilt.cast("float").cast("double").alias("tilt")
            )
    raise ArithmeticError(
        f"the mix was not balanced after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _round_rates(histogram: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Compute how many documents of each source and size have their rate ``rounded_up``.

    A task receives one row per distinct size in a source, so its input is bounded by the word
    count of that source's longest text.
    """
    bins = histogram.join(tilts, "group").select(
        "group",
        "size",
        "documents",
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    prepare_workers(bins.sparkSession)
    schema = bins.withColumn("rounded_up", F.lit(None).cast("long")).schema
    return bins.groupBy("group").applyInPandas(_diffuse_rounding_error, schema)


def _diffuse_rounding_error(bins: pd.DataFrame) -> pd.DataFrame:
    """Round rates in descending size order, carrying the rounding error forward.

    A bin is rounded in the opposite direction if the smaller sizes cannot absorb its error.
    """
    bins = bins.sort_values("size", ascending=False)
    fractions = bins["rate"] % 1
    bin_words = bins["size"] * bins["documents"]
    shortfall = bins["target"].iloc[0] - (bins["rate"] // 1 * bin_words).sum()
    capacity = bin_words[fractions > 0].sum()
    carried_error = 0.0
    rounded_up = []
    for size, n_documents, fraction in zip(bins["size"], bins["documents"], fractions):
        count = 0
        if fraction:
            capacity -= size * n_documents
            carried_error += fraction * size * n_documents
            min_count = math.ceil((shortfall - capacity) / size)
            max_count = math.floor(shortfall / size)
            if min_count > max_count:
                min_count = max_count = round((shortfall - capacity / 2) / size)
            count = min(
                max(round(carried_error / size), min_count, 0),
                max(max_count, 0),
                n_documents,
            )
        rounded_up.append(count)
        carried_error -= count * size
        shortfall -= count * size
    return bins.assign(rounded_up=rounded_up)
