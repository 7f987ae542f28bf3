"""Mix data sources according to a curriculum, using only DataFrame functions.

A source's *schedule* gives its weight at evenly spaced points of the training run, with linear
interpolation between them. The schedule's integral determines how many words the source
contributes, and its cumulative integral how many are required by each point. Each source's
documents are queued in a fixed random order, repeated per epoch, and each is assigned the position
where cumulative demand reaches its midpoint. Sorting by position interleaves the sources into one
training stream.

Running totals are computed in hash buckets, so the job tolerates any skew between sources. Nothing
is collected to the driver, so there may be any number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.operators.running import (
    compute_bucket_offsets,
    hash_bucket,
    log_bucket,
    add_running_totals,
)
from remitscope.sources.scratch import materialize

# With 4,096 buckets, a source of ten billion documents is summed 2.5 million rows at a time.
_QUEUE_BAND_BITS = 12
_STREAM_BANDS = 1 << _QUEUE_BAND_BITS
_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``docs`` (``doc_id, source``) is sampled for training.

    ``schedules`` has one ``source, weights`` row per source, with at least two weights. The budget
    is ``budget_share`` of the total size, split between sources by mean weight. Each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.

    Adds or replaces ``size``, ``source_size``, ``target``, ``taken`` (size times number of samples)
    and ``positions`` (training progress at each sample, from 0 to 1). Documents are never split, so
    a source misses its target by at most half a document. The result is deterministic.

    A null source is treated like any other. Sources without a schedule, and rows whose size is null
    or 0, are never sampled. Each row is a separate document, even if its id is null or duplicated,
    and empty input produces an empty plan. ``docs`` is read twice.
    """
    passthrough_columns = docs.drop(*_PLAN_COLUMNS).columns
    keyed_docs = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in passthrough_columns]).alias(
            "document"
        ),
        F.struct("source").alias(
            "queue"
        ),  # Wrapping in a struct makes the join key null-safe.
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    keyed_docs = keyed_docs.withColumn(
        "rank", F.xxhash64(F.lit(seed), "document.doc_id", "size")
    )
    keyed_docs = keyed_docs.withColumn(
        "band", hash_bucket(F.col("rank"), _QUEUE_BAND_BITS)
    )

    bucket_offsets = materialize(
        compute_bucket_offsets(keyed_docs, ["queue"], "band", {"size": F.col("size")})
    )
    sources = bucket_offsets.groupBy("queue").agg(
        F.max("size_total").alias("source_size")
    )
    targets = materialize(
        _with_targets(
            _integrate_schedules(sources, schedules), budget_share, max_epochs
        )
    )

    tiebreakers = [F.xxhash64("document.text")] if "text" in passthrough_columns else []
    bucket_window = Window.partitionBy("queue", "band").orderBy("rank", *tiebreakers)
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("size_before") + F.col("so_far") - F.col("size") / 2
    epoch_midpoints = F.array(
        *[midpoint + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda x: (x < F.col("target")) & (F.col("size") > 0)
    )
    return (
        keyed_docs.withColumn("so_far", running_size)
        .join(bucket_offsets.join(targets, "queue"), ["queue", "band"])
        .withColumn(
            "positions",
            F.transform(
                sampled_midpoints,
                lambda x: _inverse_cumulative_demand(x / F.col("target")),
            ),
        )
        .withColumn("taken", F.col("size") * F.size("positions"))
        .select("document.*", *_PLAN_COLUMNS)
    )


def training_order(plan: DataFrame, numbered: bool = False) -> DataFrame:
    """Explode a :func:`plan_mix` result to one row per sample, range-sorted by ``position``.

    If ``numbered``, each sample keeps its ``size`` and gets its offsets in the combined stream:
    ``step`` (number of prior samples) and ``start`` (their total size). This reads ``plan`` twice.
    """
    samples = plan.withColumn("position", F.explode("positions"))
    sort_keys = ["position", "doc_id"]
    if not numbered:
        return samples.drop(*_PLAN_COLUMNS).orderBy(*sort_keys)
    bucket = F.floor(F.col("position") * _STREAM_BANDS)
    measures = {"_uses": F.lit(1), "_words": F.col("size")}
    return (
        add_running_totals(samples, [], [*sort_keys, "source"], bucket, measures)
        .withColumns(
            {"step": F.col("_uses") - 1, "start": F.col("_words") - F.col("size")}
        )
        .drop(*measures, *[f"{name}_total" for name in measures])
        .drop(*[name for name in _PLAN_COLUMNS if name != "size"])
        .orderBy("step")
    )


def build_ramp_schedules(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Build linear schedules whose means are ``weights``, assigned to the sources round-robin.

    Sources are ordered by code point, nulls last. Each schedule starts halfway between its mean and
    a uniform mix, so that training shifts from a broad mix towards the higher-weighted sources. No
    weight falls below 0.
    """
    source = F.col("source")
    first_code_point = F.coalesce(F.ascii(source), F.lit(0x110000))
    sources = materialize(docs.select(source).distinct())
    ranked = add_running_totals(
        sources, [], [source], first_code_point, {"rank": F.lit(1)}
    )
    mean_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    start_weight = F.least(
        (mean_weight + sum(weights) / len(weights)) / 2, 2 * mean_weight
    )
    return ranked.select(
        source, F.array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def _integrate_schedules(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``weights``, their cumulative integral ``areas`` and their mean ``weight``."""
    weights = F.col("weights")

    def add_trapezoid(areas: Column, knot: Column) -> Column:
        return F.array_append(
            areas, areas[knot - 1] + (weights[knot - 1] + weights[knot]) / 2
        )

    keyed_schedules = schedules.select(
        F.struct("source").alias("queue"), weights.cast("array<double>")
    )
    knots = F.sequence(F.lit(1), F.size(weights) - 1)
    return materialize(
        sources.join(keyed_schedules, "queue", "left")
        .withColumn("weights", F.coalesce(weights, F.lit([0.0, 0.0])))
        .withColumn("areas", F.reduce(knots, F.lit([0.0]), add_trapezoid))
        .withColumn("weight", F.element_at("areas", -1) / (F.size(weights) - 1))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: ``min(cap, weight * level)``, with a shared level.

    Sources reach their cap in order of ``cap / weight``. Assuming that any prefix of them is capped
    gives a lower bound on the level, exact for the right prefix, so the maximum is the true level.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    running_totals = add_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "queue"],
        log_bucket(cap / weight),
        {"limits": cap, "shares": weight},
    )
    budget = budget_share * sources.agg(F.sum("source_size")).scalar()
    remaining_budget = budget - (F.col("limits") - cap)
    remaining_weight = F.expr("shares_total - shares") + weight
    level = (
        running_totals.select((remaining_budget / remaining_weight).alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    return sources.withColumn("target", F.least(cap, F.zeroifnull(level) * weight))


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Invert ``areas`` to find the position where a source reaches ``fraction`` of its target."""
    areas, weights = F.col("areas"), F.col("weights")
    target_area = fraction * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[segment]
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve weight * x + slope * x ** 2 / 2 = residual, in a form that allows for a slope of 0.
    root = (
        2
        * residual
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0)))
        )
    )
    return (segment + root) / (F.size(weights) - 1)
