"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is joined apart; there can't be more such keys.
SHARE = 1000


def join_counted(rows: DataFrame, keys: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, whose column ``count`` says how many of the
    ``total`` rows have each key.

    The rows of frequent keys stay where they are, and the few keys come to them.  Only
    the others are shuffled, so no task gets more than its share.  ``rows`` is read twice.
    """
    frequent = F.col(count) > total // SHARE
    few = keys.where(frequent)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(keys.where(~frequent), key)
    return rows.join(F.broadcast(few), key).unionByName(others)
