"""Exact and approximate medians of many variables without gathering a group.

An exact median needs the values at two middle ranks.  Sorting a whole
variable in one task (or holding all its distinct values, as ``percentile``
does) does not scale, so the exact median is found in three passes:

1. a mergeable quantile sketch (``percentile_approx``) gives value bands around
   the middle, each wider than the one before; the last holds all values;
2. one pass counts the values below and up to the end of each band, which shows
   the narrowest band that really holds the middle ranks;
3. the values inside it collapse to (value, count) pairs; a running count over
   those few distinct values locates the exact middle ranks.

A value repeated a third of all rows collapses to one (value, count) pair,
so a hot value never lands in a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Sketch accuracy: the rank error of percentile_approx is at most n / accuracy.
SKETCH_ACCURACY = 10_000
# Widths of the bands, as multiples of the narrowest.
BAND_WIDTHS = (1, 10, 100)


def to_long(df: DataFrame, variables: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot variables into (variable, value) rows, values as double."""
    cast = df.select(*[F.col(v).cast("double").alias(v) for v in variables])
    return cast.unpivot([], variables, name, value)


def exact_medians(long: DataFrame, group: str = "variable", value: str = "value",
                  accuracy: int = SKETCH_ACCURACY, margin: float | None = None) -> DataFrame:
    """(group, n, median) with n the non-NULL count; even counts average the middle pair.

    ``margin`` is half the share of ranks in the narrowest band, by default three times the
    sketch's error.  It decides how many values are sorted, never the result.
    """
    vals = long.filter(F.col(value).isNotNull() & ~F.isnan(value)).select(group, value)
    half = [min(0.5, (margin or 3.0 / accuracy) * width) for width in BAND_WIDTHS]
    sketch = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5 - h for h in half] + [0.5 + h for h in half], accuracy).alias("edges"),
        F.struct(F.min(value).alias("lo"), F.max(value).alias("hi")).alias("all"),
    )
    around = [F.struct(F.col("edges")[i].alias("lo"), F.col("edges")[i + len(half)].alias("hi")) for i in range(len(half))]
    bands = sketch.select(group, "n", F.array(*around, F.col("all")).alias("bands"))
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.floor(F.col("n") / 2) + 1
    # One row per variable: the bands are as small a table as the variable list.
    counts = vals.join(F.broadcast(bands), group).groupBy(group, "n", "bands").agg(*[
        F.struct(F.count_if(F.col(value) < F.col("bands")[i]["lo"]).alias("below"),
                 F.count_if(F.col(value) <= F.col("bands")[i]["hi"]).alias("upto")).alias(f"count{i}")
        for i in range(len(half) + 1)
    ])
    holding = F.coalesce(*[
        F.when((F.col(f"count{i}.below") < k1) & (F.col(f"count{i}.upto") >= k2),
               F.struct(F.col("bands")[i]["lo"].alias("lo"), F.col("bands")[i]["hi"].alias("hi"), F.col(f"count{i}.below").alias("below")))
        for i in range(len(half) + 1)
    ])
    chosen = counts.select(group, "n", holding.alias("band")).select(group, "n", "band.*")
    inside = (
        vals.join(F.broadcast(chosen), group)
        .filter((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
        .groupBy(group, "n", "below", value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = W.partitionBy(group).orderBy(value).rowsBetween(W.unboundedPreceding, 0)
    ranked = inside.withColumn("last_rank", F.col("below") + F.sum("cnt").over(w))
    # The value at a rank is the smallest one whose last rank reaches it.
    return ranked.groupBy(group, "n").agg(
        ((F.min(F.when(F.col("last_rank") >= k1, F.col(value))) + F.min(F.when(F.col("last_rank") >= k2, F.col(value)))) / 2)
        .cast("double").alias("median")
    ).select(group, F.col("n").cast("bigint").alias("n"), "median")


def medians_of(df: DataFrame, variables: list[str]) -> DataFrame:
    """(variable, n, median) for each listed column, in list order; NULL median when n is 0."""
    res = exact_medians(to_long(df, variables))
    order = df.sparkSession.createDataFrame(
        [(v, i) for i, v in enumerate(variables)], "variable string, _pos int"
    )
    out = order.join(res, "variable", "left").orderBy("_pos")
    return out.select("variable", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "median")


def approx_medians_of(df: DataFrame, variables: list[str], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """(variable, n, approx_median) from one mergeable sketch per variable.

    The returned value is a data value whose rank is within n / accuracy of
    the middle rank.
    """
    long = to_long(df, variables)
    vals = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    res = vals.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )
    order = df.sparkSession.createDataFrame(
        [(v, i) for i, v in enumerate(variables)], "variable string, _pos int"
    )
    out = order.join(res, "variable", "left").orderBy("_pos")
    return out.select(
        "variable",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("approx_median").cast("double").alias("approx_median"),
    )
