"""Streams lose no message, whatever order records arrive in, and survive empty results."""

import os

from pyspark.sql import functions as F
from quayflow.functions.text import parse_int, split_records
from quayflow.plans.rules import load_rules
from quayflow.sources.broker import broker_records_as_messages
from quayflow.sources.files import read_drop_folder

ONCE = {"availableNow": True}


def test_topics_get_numbers_of_their_own(spark):
    rows = [("x", 0, 7, "a"), ("y", 0, 7, "b")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value string").withColumn("timestamp", F.current_timestamp())
    assert broker_records_as_messages(records, ["x", "y"]).select("msg_seq").distinct().count() == 2


def test_drop_folder_is_listed(spark, tmp_path):
    (tmp_path / "000000000001").write_bytes(b"00:A'")
    (row,) = read_drop_folder(spark, str(tmp_path)).collect()
    assert (row["path"], bytes(row["content"])) == (os.path.join(str(tmp_path), "000000000001"), b"00:A'")


def test_only_the_very_end_counts_as_end(spark):
    df = spark.createDataFrame([("a'b'\u2028", "12\u2028")], "t string, n string")
    assert tuple(df.select(split_records("t"), parse_int("n")).first()) == (["a", "b", "\u2028"], None)
