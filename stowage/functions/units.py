"""Byte units and the flat storage rate used by the storage report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GB = 10 ** 9
GIB = 2 ** 30
TIB = 2 ** 40

MULTI_REGION = "multi-region"

# Dollars per TiB-month in the storage report: multi-region buckets and all
# other location types.
MULTI_REGION_TIB_MONTH = 26.0
OTHER_TIB_MONTH = 20.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gigabytes(c) -> Column:
    return _col(c).cast("double") / F.lit(float(GB))


def gibibytes(c) -> Column:
    return _col(c).cast("double") / F.lit(float(GIB))


def tebibytes(c) -> Column:
    return _col(c).cast("double") / F.lit(float(TIB))


def monthly_cost(location_type, tib) -> Column:
    """Report rate: $26 per TiB for multi-region, $20 for anything else."""
    rate = F.when(_col(location_type) == MULTI_REGION, F.lit(MULTI_REGION_TIB_MONTH)) \
        .otherwise(F.lit(OTHER_TIB_MONTH))
    return _col(tib) * rate
