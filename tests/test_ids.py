"""Dense row ids: order, gaps, many buckets and missing values."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from quayflow.operators.ids import bucket_of, dense_ids, quantile_splits


@pytest.mark.parametrize("cuts", [[], [5], [0, 3, 4, 90], list(range(-50, 150, 7)), ["b", "it's", "x\\y"]])
def test_bucket_is_the_number_of_cut_points_not_above_the_value(spark, cuts):
    values = ["", "a", "b", "it", "it's", "x", "x\\y", "z"] if cuts and isinstance(cuts[0], str) else list(range(-60, 160))
    rows = spark.createDataFrame([(v,) for v in values], "v string" if isinstance(values[0], str) else "v long")
    found = {r.v: r.b for r in rows.select("v", bucket_of("v", cuts).alias("b")).collect()}
    assert found == {v: bisect_right(cuts, v) for v in values}


def test_ids_are_dense_and_in_order_over_many_buckets(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 100003).alias("seq"))
    splits = quantile_splits(rows, "seq", 3000)
    assert len(splits) > 2000
    found = dense_ids(rows, ["seq"], splits, start=11).orderBy("seq").collect()
    assert [r.id for r in found] == list(range(11, 5011))


def test_rows_without_an_order_value_come_first(spark):
    rows = spark.createDataFrame([(3,), (None,), (1,), (2,)], "seq int")
    assert {r.seq: r.id for r in dense_ids(rows, ["seq"], [2, 3]).collect()} == {None: 1, 1: 2, 2: 3, 3: 4}


def test_the_expression_does_not_nest_with_the_number_of_cut_points(spark):
    frame = spark.range(10).select(bucket_of("id", range(0, 80000, 10)).alias("b"))
    assert [r.b for r in frame.collect()] == [1] * 10
    assert "CASE" not in frame._jdf.queryExecution().optimizedPlan().toString()
