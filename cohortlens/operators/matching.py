"""Nearest-neighbour and caliper matching on a propensity score, at any scale.

Greedy one-to-one matching looks sequential (visit treated units by rising
distance, give each its nearest control unless taken) but it is not: each
treated unit's only candidate is fixed before the loop starts, so every
control simply goes to the closest treated unit claiming it.  That is two
arg-min reductions:

1. Nearest control per treated score: a two-sided as-of join.  Distinct
   scores are range-partitioned into quantile buckets; each bucket also
   receives the closest control just below and just above its range, then a
   running ``last(..., ignorenulls)`` over the bucket in ascending and in
   descending score order finds the nearest control on each side.  No
   partition holds more than one bucket of *distinct* scores, so a score
   shared by a third of all units costs one row, not a third of the data.
2. Per control, the claiming treated unit with the smallest distance
   (``min`` of a (distance, treated id) struct): a plain grouped aggregate.

Ties: equal distances go to the lowest control id in step 1 and to the lowest
treated id in step 2.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Greedy matching caliper on the raw probability scale.
DEFAULT_CALIPER = 0.018


def _bucket_splits(scores: DataFrame, col: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return [-math.inf, math.inf]
    probs = [i / buckets for i in range(1, buckets)]
    qs = scores.approxQuantile(col, probs, 1.0 / (4 * buckets))
    inner = sorted({q for q in qs if q is not None and math.isfinite(q)})
    return [-math.inf] + inner + [math.inf]


def default_buckets(n_scores: int, rows_per_bucket: int = 50_000) -> int:
    """Enough buckets that none outgrows a task, however many distinct scores there are."""
    return max(1, math.ceil(n_scores / rows_per_bucket))


def nearest_control(
    scored: DataFrame,
    id_col: str = "stay_id",
    treat_col: str = "beta_blocker",
    score_col: str = "pscore",
    buckets: int | None = None,
) -> DataFrame:
    """For each treated row, the control with the closest score.

    Returns (treated_<id>, control_<id>, distance, treated_score,
    control_score); treated rows get no row when there is no control.
    Controls may repeat across treated rows.
    """
    s = scored.select(
        F.col(id_col).alias("id"), F.col(treat_col).alias("t"), F.col(score_col).cast("double").alias("s")
    ).filter(F.col("s").isNotNull() & F.col("t").isin(0, 1))
    controls = s.filter(F.col("t") == 0).groupBy("s").agg(F.min("id").alias("cid"))
    treated_scores = s.filter(F.col("t") == 1).select("s").distinct()

    if buckets is None:
        n = controls.count() + treated_scores.count()
        buckets = default_buckets(n)
    splits = _bucket_splits(controls.select("s").unionByName(treated_scores), "s", buckets)
    if len(splits) > 2:
        bucketizer = Bucketizer(splits=splits, inputCol="s", outputCol="b")
        controls_b = bucketizer.transform(controls)
        treated_b = bucketizer.transform(treated_scores)
    else:
        controls_b = controls.withColumn("b", F.lit(0.0))
        treated_b = treated_scores.withColumn("b", F.lit(0.0))

    # Closest control below and above every bucket, from per-bucket extremes.
    extremes = controls_b.groupBy("b").agg(
        F.min(F.struct("s", "cid")).alias("lo"),
        F.max(F.struct(F.col("s"), (-F.col("cid")).alias("neg"))).alias("hi"),
    )
    all_b = controls_b.select("b").unionByName(treated_b.select("b")).distinct()
    per_bucket = all_b.join(extremes, "b", "left")
    order = W.orderBy("b")
    neighbours = per_bucket.select(
        "b",
        F.last("hi", ignorenulls=True).over(order.rowsBetween(W.unboundedPreceding, -1)).alias("below"),
        F.first("lo", ignorenulls=True).over(order.rowsBetween(1, W.unboundedFollowing)).alias("above"),
    )
    # The bucket table has one row per bucket (bounded by the bucket count),
    # so this unpartitioned window is tiny.
    extra = neighbours.select(
        "b", F.col("below.s").alias("s"), (-F.col("below.neg")).alias("cid")
    ).filter(F.col("s").isNotNull()).unionByName(
        neighbours.select("b", F.col("above.s").alias("s"), F.col("above.cid").alias("cid")).filter(
            F.col("s").isNotNull()
        )
    )
    rows = (
        controls_b.select("b", "s", "cid", F.lit(0).alias("kind"))
        .unionByName(extra.select("b", "s", "cid", F.lit(0).alias("kind")))
        .unionByName(treated_b.select("b", "s", F.lit(None).cast("bigint").alias("cid"), F.lit(1).alias("kind")))
    )
    ctrl = F.when(F.col("kind") == 0, F.struct("s", "cid"))
    asc = W.partitionBy("b").orderBy(F.col("s").asc(), F.col("kind").asc(), F.col("cid").desc())
    desc = W.partitionBy("b").orderBy(F.col("s").desc(), F.col("kind").asc(), F.col("cid").desc())
    sides = rows.select(
        "s",
        "kind",
        F.last(ctrl, ignorenulls=True).over(asc.rowsBetween(W.unboundedPreceding, 0)).alias("dn"),
        F.last(ctrl, ignorenulls=True).over(desc.rowsBetween(W.unboundedPreceding, 0)).alias("up"),
    ).filter(F.col("kind") == 1)
    d_dn = F.col("s") - F.col("dn.s")
    d_up = F.col("up.s") - F.col("s")
    take_dn = F.col("up").isNull() | (
        F.col("dn").isNotNull() & ((d_dn < d_up) | ((d_dn == d_up) & (F.col("dn.cid") < F.col("up.cid"))))
    )
    best = sides.select(
        "s",
        F.when(take_dn, F.col("dn.cid")).otherwise(F.col("up.cid")).alias("control_id"),
        F.when(take_dn, F.col("dn.s")).otherwise(F.col("up.s")).alias("control_score"),
    ).filter(F.col("control_id").isNotNull())

    treated = s.filter(F.col("t") == 1).select(F.col("id").alias("treated_id"), "s")
    joined = treated.join(best, "s", "inner")
    return joined.select(
        "treated_id",
        "control_id",
        F.abs(F.col("s") - F.col("control_score")).alias("distance"),
        F.col("s").alias("treated_score"),
        "control_score",
    )


def caliper_pairs(nearest: DataFrame, caliper: float = DEFAULT_CALIPER) -> DataFrame:
    """Greedy 1:1 pairs without control reuse from the nearest-control table.

    Candidates beyond the caliper are dropped; each control keeps its closest
    claimant (lowest treated id on ties); other claimants stay unmatched and
    never get a second choice.
    """
    cand = nearest.filter(F.col("distance") <= F.lit(caliper))
    win = cand.groupBy("control_id").agg(
        F.min(F.struct("distance", "treated_id", "treated_score", "control_score")).alias("w")
    )
    return win.select(
        F.col("w.treated_id").alias("treated_id"),
        "control_id",
        F.col("w.distance").alias("distance"),
        F.col("w.treated_score").alias("treated_score"),
        F.col("w.control_score").alias("control_score"),
    )


def matched_rows(pairs: DataFrame, id_col: str = "stay_id", treat_col: str = "beta_blocker",
                 score_col: str = "pscore") -> DataFrame:
    """Two rows per pair (treated, control) with the pair id = treated id."""
    treated = pairs.select(
        F.col("treated_id").alias(id_col),
        F.lit(1).cast("int").alias(treat_col),
        F.col("treated_score").alias(score_col),
        F.col("treated_id").alias("pair_id"),
    )
    controls = pairs.select(
        F.col("control_id").alias(id_col),
        F.lit(0).cast("int").alias(treat_col),
        F.col("control_score").alias(score_col),
        F.col("treated_id").alias("pair_id"),
    )
    return treated.unionByName(controls)
