"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeledger.functions.columns import ColumnLike, as_column

TOTAL_TYPE = "decimal(30,2)"
RATE_TYPE = "decimal(16,8)"


def coalesce_zero(amount: ColumnLike) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def difference(amount: ColumnLike, other: ColumnLike) -> Column:
    return (as_column(amount) - as_column(other)).cast(TOTAL_TYPE)


def convert_currency(amount: ColumnLike, rate: ColumnLike) -> Column:
    """Multiply `amount` by `rate` exactly, then round half away from zero to two decimals."""
    return F.round(as_column(amount) * as_column(rate), 2).cast(TOTAL_TYPE)


def log_amount(amount: ColumnLike) -> Column:
    """Return `log1p` of the absolute amount. Zero and null both map to 0."""
    return F.log1p(F.abs(F.coalesce(amount, F.lit(0)).cast("double")))


def amount_bucket(amount: ColumnLike) -> Column:
    """Bucket the absolute amount on a log scale. Buckets grow by a factor of about 1.65."""
    return F.floor(log_amount(amount) * 2)
