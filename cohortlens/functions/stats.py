"""Statistical helpers: normal tail probabilities and 2x2 odds ratios."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Two-sided 95% normal quantile used for Wald intervals.
Z_975 = 1.959963984540054


def two_sided_p(z: float) -> float:
    """Two-sided standard normal tail probability of |z| (driver-side scalar)."""
    if z is None or not math.isfinite(z):
        return float("nan") if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


_erfc = np.vectorize(math.erfc, otypes=[float])


@F.pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Column version of :func:`two_sided_p`.

    Spark has no ``erfc``; this Arrow-batched UDF runs only on aggregated rows
    (one per estimate), never on unit rows.
    """
    values = z.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(values.shape, np.nan)
    ok = ~np.isnan(values)
    out[ok] = _erfc(np.abs(values[ok]) / math.sqrt(2.0))
    return pd.Series(out)


def odds_ratio_columns(a: Column, b: Column, c: Column, d: Column) -> dict[str, Column]:
    """Odds ratio, 95% Wald interval and p-value from the four cell counts.

    a, b: exposed with and without the event; c, d: unexposed with and
    without.  All four results are NULL when any cell is zero.
    """
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    one = F.lit(1.0)
    # try_divide: a zero cell gives NULL instead of an ANSI division error.
    log_or = F.log(F.try_divide(a * d, b * c))
    se = F.sqrt(F.try_divide(one, a) + F.try_divide(one, b) + F.try_divide(one, c) + F.try_divide(one, d))
    return {
        "odds_ratio": F.when(ok, F.exp(log_or)),
        "ci_low": F.when(ok, F.exp(log_or - F.lit(Z_975) * se)),
        "ci_high": F.when(ok, F.exp(log_or + F.lit(Z_975) * se)),
        "p_value": F.when(ok, normal_two_sided_p(F.try_divide(F.abs(log_or), se))),
    }
