"""Grouped medians that stay exact and survive hot groups.

Spark's ``median`` keeps every distinct value of a group in one task, and one postal prefix may hold
a large share of all observations. Here a mergeable quantile sketch first gives two bounds per group
with the median between them. All values outside are merely counted, and only those between are put
in order: about a thousandth of a large group.

For an even count the result is the mean of the two middle values, as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 20_000
MARGIN = 10  # how far the bounds lie from the middle, as a multiple of the sketch's largest error

GROUP = ["__key", "__column"]


def _middle_values(values: DataFrame, accuracy: int) -> DataFrame:
    """Values near each group's median with their counts, and one row each for all below and all above."""
    margin = min(MARGIN / accuracy, 0.5)
    bounds = values.groupBy(*GROUP).agg(
        F.percentile_approx("__value", [0.5 - margin, 0.5 + margin], accuracy).alias("__bounds")
    )
    value = F.col("__value")
    clipped = (
        F.when(value < F.col("__bounds")[0], float("-inf"))
        .when(value > F.col("__bounds")[1], float("nan"))  # sorts after every number
        .otherwise(value)
    )
    return values.join(bounds, GROUP).groupBy(*GROUP, clipped.alias("__value")).agg(F.count(F.lit(1)).alias("__n"))


def _ranked_medians(counted: DataFrame) -> DataFrame:
    """Median per group from its values in order and their counts; NULLs come last and don't count."""
    present = F.col("__value").isNotNull()
    group = Window.partitionBy(*GROUP)
    ordered = group.orderBy(F.asc_nulls_last("__value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.when(present, F.col("__n"))
    ranked = (
        counted.withColumn("__last", F.sum(n).over(ordered))
        .withColumn("__total", F.sum(n).over(group))
        .withColumn("__first", F.col("__last") - F.col("__n") + 1)
    )
    lower = present & F.floor((F.col("__total") + 1) / 2).between(F.col("__first"), F.col("__last"))
    upper = present & (F.floor(F.col("__total") / 2) + 1).between(F.col("__first"), F.col("__last"))
    return ranked.groupBy(*GROUP).agg(
        ((F.max(F.when(lower, F.col("__value"))) + F.max(F.when(upper, F.col("__value")))) / 2).alias("__median")
    )


def exact_medians(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    names: Sequence[str] | None = None,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact median of each value column per non-null key, each column independently.

    Every row counts (duplicates included); NULL values are skipped and a key
    whose values are all NULL gets NULL. Output: ``key`` plus one column per value.
    ``accuracy`` only decides how many values are put in order, not the result.
    """
    present = df.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), *[F.col(v).cast("double") for v in values])
    long = present.unpivot(["__key"], list(values), "__column", "__value")
    medians = _ranked_medians(_middle_values(long, accuracy))
    return medians.groupBy(F.col("__key").alias(key)).agg(
        *[F.max(F.when(F.col("__column") == v, F.col("__median"))).alias(n) for v, n in zip(values, names or values)]
    )


def approx_medians(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median of each value column per non-null key.

    Uses Spark's mergeable quantile sketch, so memory per group is bounded by
    ``accuracy`` whatever the group's size: the returned value is an observed
    value whose rank is within about ``n / accuracy`` of the middle rank.
    """
    names = list(names or values)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.percentile_approx(v, 0.5, accuracy).cast("double").alias(n) for v, n in zip(values, names)])
    )
