"""Time arithmetic and window predicates relative to a stay's ICU admission."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_hours(ts: Column, hours: int) -> Column:
    """``ts`` plus a whole number of hours, keeping the timestamp type."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``.

    This is the calendar-hour difference used by warehouse ``DATETIME_DIFF``:
    10:50 to 10:10 the next day counts 24, although only 23h20m pass.
    Spark's ``timestampdiff`` would give 23, so the count is built from the
    day difference and the hour fields instead.  NULL when either is NULL.
    """
    days = F.datediff(end.cast("date"), start.cast("date"))
    return (days * 24 + F.hour(end) - F.hour(start)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Time passed from ``start`` to ``end`` in seconds, exact to the microsecond and free of time zones."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


@dataclass(frozen=True)
class Window:
    """A window relative to each unit's anchor time ``t0``.

    ``start_hours``/``end_hours`` are offsets from t0; ``None`` leaves that side
    open.  ``end_at`` names a unit column that closes the window instead of an
    offset (the ICU discharge time for follow-up).  Closedness of each end is
    explicit because the study's windows differ: baseline is closed at both
    ends, follow-up is open at t0+24h and closed at discharge.
    """

    start_hours: int | None = 0
    end_hours: int | None = 24
    include_start: bool = True
    include_end: bool = True
    end_at: str | None = None

    def contains(self, t: Column, t0: Column, unit_end: Column | None = None) -> Column:
        conds = []
        if self.start_hours is not None:
            lo = add_hours(t0, self.start_hours) if self.start_hours else t0
            conds.append(t >= lo if self.include_start else t > lo)
        if self.end_at is not None:
            if unit_end is None:
                raise ValueError("window closes at a unit column; pass unit_end")
            conds.append(t <= unit_end if self.include_end else t < unit_end)
        elif self.end_hours is not None:
            hi = add_hours(t0, self.end_hours)
            conds.append(t <= hi if self.include_end else t < hi)
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        return cond


# The first 24 hours of the ICU stay, both ends included.
BASELINE = Window(start_hours=0, end_hours=24)
# After hour 24 up to ICU discharge: hour 24 itself excluded, discharge included.
FOLLOW_UP = Window(start_hours=24, include_start=False, end_at="icu_outtime")
# Anything started up to the end of hour 24, however early.
UP_TO_BASELINE_END = Window(start_hours=None, end_hours=24)
# From ICU admission on, without an end.
FROM_ADMISSION = Window(start_hours=0, end_hours=None)
