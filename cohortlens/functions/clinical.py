"""Clinical scores written as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CKD-EPI 2021 creatinine equation without the race term:
# eGFR = 142 * min(c/kappa, 1)^alpha * max(c/kappa, 1)^-1.200 * 0.9938^age * m
# with (kappa, alpha, m) = (0.7, -0.241, 1.012) for women and (0.9, -0.302, 1)
# otherwise.
CKD_EPI_FEMALE = (0.7, -0.241, 1.012)
CKD_EPI_OTHER = (0.9, -0.302, 1.0)


def ckd_epi_2021(creatinine: Column, age: Column, gender: Column) -> Column:
    """Estimated GFR in mL/min/1.73m2; NULL without a creatinine value.

    Only ``gender == 'F'`` takes the female constants; any other value,
    NULL included, takes the other ones.  The NULL guard matters because
    ``least(NULL, 1)`` is 1 and would otherwise invent a normal eGFR.
    """
    female = F.coalesce(gender == F.lit("F"), F.lit(False))
    kappa = F.when(female, F.lit(CKD_EPI_FEMALE[0])).otherwise(F.lit(CKD_EPI_OTHER[0]))
    alpha = F.when(female, F.lit(CKD_EPI_FEMALE[1])).otherwise(F.lit(CKD_EPI_OTHER[1]))
    mult = F.when(female, F.lit(CKD_EPI_FEMALE[2])).otherwise(F.lit(CKD_EPI_OTHER[2]))
    ratio = creatinine / kappa
    value = (
        F.lit(142.0)
        * F.pow(F.least(ratio, F.lit(1.0)), alpha)
        * F.pow(F.greatest(ratio, F.lit(1.0)), F.lit(-1.2))
        * F.pow(F.lit(0.9938), age)
        * mult
    )
    return F.when(creatinine.isNotNull(), value)
