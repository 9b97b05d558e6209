"""Joins of event tables to study units inside time windows, and per-unit flags.

Every derived variable of the study has the same shape: events of a source
table, matched to a unit (an ICU stay) on a key, kept when their time falls in
a window relative to the unit's ICU admission, then reduced to one row per
unit.  The operators below express that shape once:

* the join is an equi-join on the key with the window as a residual
  condition, so Spark plans a sort-merge (or, for a small unit table, a
  broadcast hash) join instead of a cartesian product;
* events are reduced *before* they meet the unit table again (partial
  aggregation runs map-side right after the join), so a unit with millions of
  events leaves one row per task, and adaptive skew handling can split a hot
  key on the event side of the inner join;
* results are attached back to the full unit list with a left join on the
  unit key, one row per unit, so units without events keep their row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.timewin import Window

# Most entries a dictionary selection may hold before it is joined with a
# shuffle instead of being inlined as a pushed-down IN filter plus broadcast.
MAX_DICTIONARY_KEYS = 50_000


def select_dictionary(
    events: DataFrame,
    dictionary: DataFrame,
    predicate: Column,
    key: str = "itemid",
    attach: Mapping[str, Column] | None = None,
    max_keys: int = MAX_DICTIONARY_KEYS,
) -> DataFrame:
    """Keep events whose ``key`` has a dictionary entry matching ``predicate``.

    The dictionary is filtered first; when the selection has at most
    ``max_keys`` entries (checked by counting them), its keys become an IN
    filter that Spark pushes into the Parquet scan of the event table, and the
    attached label columns come from a broadcast of that bounded selection.
    Larger selections fall back to a planner-chosen join.  Event keys missing
    from the dictionary never match.
    """
    attach = dict(attach or {})
    chosen = dictionary.filter(predicate).select(
        F.col(key), *[expr.alias(name) for name, expr in attach.items()]
    ).dropDuplicates([key])
    keys = [r[0] for r in chosen.select(key).limit(max_keys + 1).collect()]
    if len(keys) <= max_keys:
        narrowed = events.filter(F.col(key).isin(keys)) if keys else events.filter(F.lit(False))
        if not attach:
            return narrowed
        return narrowed.join(F.broadcast(chosen), key, "inner")
    return events.join(chosen, key, "inner" if attach else "left_semi")


def window_join(
    units: DataFrame,
    events: DataFrame,
    on: str,
    time_col: str,
    window: Window,
    unit_key: str = "stay_id",
    t0: str = "icu_intime",
    t1: str = "icu_outtime",
) -> DataFrame:
    """Events matched to units on ``on`` with ``time_col`` inside ``window``.

    ``units`` must be unique on ``unit_key``.  The result has the unit key and
    the event columns (the event's own copy of ``unit_key`` is dropped when the
    join key is another column).  Rows with a NULL time never match.
    """
    unit_cols = {unit_key, on, t0}
    if window.end_at:
        unit_cols.add(t1)
    u = units.select(*[F.col(c).alias(f"_u_{c}") for c in sorted(unit_cols)])
    ev = events.filter(F.col(time_col).isNotNull())
    if on != unit_key and unit_key in ev.columns:
        ev = ev.drop(unit_key)
    cond = (ev[on] == u[f"_u_{on}"]) & window.contains(
        ev[time_col], u[f"_u_{t0}"], u[f"_u_{t1}"] if window.end_at else None
    )
    joined = ev.join(u, cond, "inner")
    keep = [c for c in ev.columns if c != unit_key]
    return joined.select(F.col(f"_u_{unit_key}").alias(unit_key), *keep)


def attach_to_units(
    units: DataFrame,
    per_unit: DataFrame,
    unit_key: str = "stay_id",
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join per-unit results onto the unit list; fill defaults for misses."""
    base = units.select(unit_key).join(per_unit, unit_key, "left")
    if defaults:
        base = base.select(
            unit_key,
            *[
                F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                for c in per_unit.columns
                if c != unit_key
            ],
        )
    return base


def window_flags(
    units: DataFrame,
    events: DataFrame,
    on: str,
    time_col: str,
    window: Window,
    flags: Mapping[str, Column],
    unit_key: str = "stay_id",
    as_boolean: bool = False,
) -> DataFrame:
    """One row per unit: for each named condition, 1 if a windowed event meets it.

    Several flags over the same source share one join and one aggregate, so a
    source table is scanned once however many flags it feeds.  Never NULL.
    """
    joined = window_join(units, events, on, time_col, window, unit_key)
    agg = joined.groupBy(unit_key).agg(
        *[F.max(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()]
    )
    out = attach_to_units(units, agg, unit_key, {name: 0 for name in flags})
    if as_boolean:
        out = out.select(unit_key, *[(F.col(n) == 1).alias(n) for n in flags])
    else:
        out = out.select(unit_key, *[F.col(n).cast("int").alias(n) for n in flags])
    return out


def first_in_window(
    units: DataFrame,
    events: DataFrame,
    on: str,
    time_col: str,
    value_col: str,
    window: Window,
    unit_key: str = "stay_id",
) -> DataFrame:
    """Earliest event value per unit inside the window (units without one: no row).

    Equal earliest times take the lowest value.  Uses ``min`` over a
    (time, value) struct: a partial aggregate map-side and a final one after
    the shuffle, without gathering any unit's events into a list.
    """
    joined = window_join(units, events, on, time_col, window, unit_key)
    first = joined.groupBy(unit_key).agg(
        F.min(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v"))).alias("_first")
    )
    return first.select(
        unit_key,
        F.col("_first.v").alias(value_col),
        F.col("_first.t").alias(time_col),
    )
