"""Joining rows to one value per key when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one in this many rows, so fewer keys than this can be hot.
HOT_SHARE = 1000


def with_key_values(rows: DataFrame, values: DataFrame, key: str, row_count: str) -> DataFrame:
    """``rows`` with the columns of ``values``, an inner join on ``key``.

    ``values`` has one row per key and tells in ``row_count`` how many of ``rows``
    have that key. The hot keys, fewer than :data:`HOT_SHARE` by definition, are
    broadcast, so their rows stay where they are; all others are shuffled by key,
    and no task gets more than its share. Both inputs are read more than once:
    pass written tables or cheap plans. The column ``row_count`` is dropped.
    """
    total = values.agg(F.sum(row_count)).scalar()
    is_hot = F.col(row_count) * HOT_SHARE > total
    hot = F.broadcast(values.where(is_hot).drop(row_count))
    rest = rows.join(F.broadcast(values.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(values.where(~is_hot).drop(row_count), key))
