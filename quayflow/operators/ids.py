"""Dense, ordered row ids without a single-partition window.

A global ``row_number()`` would pull every row into one task.  Instead rows are
cut into buckets by quantiles of the first order column, each bucket is ranked
on its own, and a tiny table of cumulative bucket sizes (one row per bucket,
broadcast) turns bucket ranks into global ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_splits(df: DataFrame, column: str, n_buckets: int) -> list[int]:
    """Approximate quantile cut points of an integer column (one cheap scan)."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.select(column).approxQuantile(column, probs, 1.0 / (4 * n_buckets))
    return sorted({int(q) for q in qs})


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(v))


def bucket_sql(col: str, splits: Sequence) -> str:
    """SQL text of the bucket index of ``col``: how many cut points are not above it.

    A binary search over one constant array, so the expression has the same shape
    for any number of cut points.  NULL falls into the first bucket, where it sorts."""
    if not splits:
        return "0"
    cuts = f"array({', '.join(map(_literal, splits))})"
    steps = ", ".join(str(1 << i) for i in reversed(range(len(splits).bit_length())))
    return (
        f"aggregate(array({steps}), 0, (below, step) -> "
        f"IF(coalesce(try_element_at({cuts}, below + step) <= {col}, false), below + step, below))"
    )


def bucket_of(column: str, splits: Sequence) -> Column:
    """Index of the bucket holding a column's value (see ``bucket_sql``)."""
    return F.expr(bucket_sql(f"`{column}`", splits))


def dense_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    splits: Sequence[int],
    start: int | Column = 1,
    id_col: str = "id",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Number rows from ``start`` without gaps in ``order_cols`` order (per
    ``group_cols``).  The order columns must identify a row."""
    group_cols = list(group_cols)
    d = df.withColumn("_bucket", bucket_of(order_cols[0], splits))
    counts = d.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols))
    ranked = d.withColumn("_rn", rank)
    # offsets has one row per (group, bucket): bounded by the bucket count
    out = ranked.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = out.withColumn(id_col, (start_col + F.col("_off") + F.col("_rn") - 1).cast("long"))
    return out.drop("_bucket", "_off", "_rn")


def string_splits(df: DataFrame, column: str, n_buckets: int, sample_per_bucket: int = 64) -> list:
    """Cut points for a text column, from a bounded random sample of its values."""
    if n_buckets <= 1:
        return []
    total = df.count()
    if total == 0:
        return []
    want = n_buckets * sample_per_bucket
    fraction = min(1.0, want / total)
    sample = sorted(
        r[0] for r in df.select(column).sample(fraction=fraction, seed=17).collect() if r[0] is not None
    )
    if not sample:
        return []
    cuts = [sample[min(len(sample) - 1, (i * len(sample)) // n_buckets)] for i in range(1, n_buckets)]
    return sorted(set(cuts))
