"""Tokenising expressions on small hand-built messages, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayflow.functions.text import (
    clean_text,
    flatten_fields,
    header_time,
    message_type,
    parse_int,
    record_fields,
    split_records,
    too_short,
    type_of_raw,
)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "record, fields",
    [
        ("10:a::b::", ["a", "", "b"]),
        ("10", []),
        ("10:", []),
        (":::", []),
        ("10::a", ["", "a"]),
        ("", []),
    ],
)
def test_record_fields(spark, record, fields):
    assert _one(spark, record_fields, record) == fields


@pytest.mark.parametrize(
    "text, records",
    [
        ("00:A'10:B'99:2'", ["00:A", "10:B", "99:2"]),
        ("00:A''10:B'", ["00:A", "", "10:B"]),
        ("00:A'99:2'   ", ["00:A", "99:2", "   "]),
        ("'''", []),
        ("", []),
        ("'00:A", ["", "00:A"]),
    ],
)
def test_split_records(spark, text, records):
    assert _one(spark, split_records, text) == records


def test_line_breaks_carry_no_meaning(spark):
    a = "00:FTVD7D:R:9'\r\n10:a:b'\n99:3'"
    assert _one(spark, clean_text, a) == "00:FTVD7D:R:9'10:a:b'99:3'"


def test_flatten_keeps_message_order_and_repeats(spark):
    text = "00:T:x'30:skip'10:a:b'10:c::'99:4'"
    got = spark.createDataFrame([(text,)], "t string").select(
        flatten_fields(split_records(F.col("t")), ["00", "10"]).alias("f")
    ).first()["f"]
    assert got == ["T", "x", "a", "b", "c"]


@pytest.mark.parametrize(
    "value, expected",
    [("09", 9), ("+91", 91), ("-5", -5), (" 91", None), ("9C", None), ("", None), ("99999999999", None)],
)
def test_parse_int_is_strict(spark, value, expected):
    assert _one(spark, parse_int, value) == expected


def test_type_and_short_messages(spark):
    rows = [("00:FTVD7D:x",), ("00:AB",), (None,), ("﻿00:VDL24H",), ("00:ftvd7d:x",)]
    df = spark.createDataFrame(rows, "raw string").withColumn("text", clean_text("raw"))
    got = [
        (r.t, r.s)
        for r in df.select(message_type("text").alias("t"), too_short("raw", "text").alias("s")).collect()
    ]
    assert got == [("FTVD7D", False), (None, True), (None, True), (":VDL24", False), ("ftvd7d", False)]


def test_header_time_is_utc_and_strict(spark):
    import datetime

    rows = [("00:A:B:9:S:R:202601011259:C'",), ("00:A:B:9:S:R:202602301259'",), ("10:A:B:9:S:R:202601011259'",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.h for r in df.select(F.unix_seconds(header_time(split_records("t"))).alias("h")).collect()]
    want = int(datetime.datetime(2026, 1, 1, 12, 59, tzinfo=datetime.timezone.utc).timestamp())
    assert got == [want, None, None]


def test_kafka_records_become_messages(spark):
    import datetime

    from quayflow.sources.broker import broker_records_as_messages

    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    # Kafka-shaped rows made up for the test: key, value bytes, position, time
    rows = [
        (b"V1", b"00:FTVD7D:x'", "edi.vessel.main", 3, 7, t0),
        (b"V1", b"00:FTVD7D:y'", "edi.vessel.main", 3, 8, t0),
        (None, None, "edi.vessel.misc", 0, 7, t0),
    ]
    src = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = broker_records_as_messages(src).orderBy("msg_seq").collect()
    assert [r.raw for r in got] == ["00:FTVD7D:x'", "00:FTVD7D:y'", None]
    assert len({r.msg_seq for r in got}) == 3
    assert got[0].msg_seq + 1 == got[1].msg_seq
    assert "key" not in got[0].asDict()


def test_type_is_found_past_line_breaks(spark):
    raws = ["00:FTVD7D:R", "0\r\n0:FT\nVD7D:R", "\n" * 12 + "00:FTVD7D", "00:FTVD7", "00:FTVD7\n", "新00:FTVD7D", "", None]
    rows = spark.createDataFrame([(r,) for r in raws], "raw string").select(type_of_raw("raw").alias("t"))
    assert [r.t for r in rows.collect()] == ["FTVD7D"] * 3 + [None, None, ":FTVD7", None, None]
