"""Filter large stored tables to the keys in a batch before shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.operators.joins import semi_join
from changeledger.operators.sieve import split_by_bloom_filter
from changeledger.runtime import materialize

MAX_PUSHDOWN_KEYS = 500


class KeySet:
    """The non-null values of `column` in `rows`, which should be cheap to rescan.

    Small key sets are pushed down as an IN predicate, so Parquet statistics can skip most of a
    table. Larger sets are materialized and semi-joined, and Spark broadcasts them if they fit.
    Set `distinct` if `rows` is already materialized with one row per key.
    """

    def __init__(self, rows: DataFrame, column: str, distinct: bool = False):
        self.column = column
        keys = rows.select(column).dropna()
        collected_keys = [key for (key,) in keys.take(MAX_PUSHDOWN_KEYS + 1)]
        self.is_empty = not collected_keys
        self._stored = None
        if len(collected_keys) <= MAX_PUSHDOWN_KEYS:
            self._listed = F.col(column).isin(sorted(set(collected_keys)))
        else:
            self._stored = keys if distinct else materialize(keys.distinct())

    def select(self, rows: DataFrame, sieved: bool = False) -> DataFrame:
        """Return the rows whose key is in this set.

        Set `sieved` to apply a Bloom filter before the join, so that few non-matching rows are
        shuffled when the key set is too large to broadcast.
        """
        if self._stored is None:
            return rows.filter(self._listed)
        if sieved:
            rows, _ = split_by_bloom_filter(rows, self._stored)
        return semi_join(rows, self._stored, self.column)
