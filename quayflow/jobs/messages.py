"""Message-level jobs: routing, tokenising, projection, validation and monitoring.

All of them are narrow projections over the de-duplicated messages, except the
few aggregates (counts, quantiles), which use partial aggregation before their
shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayflow.functions.text import (
    doubled_quotes,
    flatten_fields,
    header_hour,
    header_time,
    kept_records,
    parse_int,
    record_fields,
    record_tag,
    split_records,
    too_short,
)
from quayflow.plans.extract import bound_arguments, render_statement, with_records
from quayflow.plans.pipeline import Pipeline, table_path
from quayflow.plans.rules import load_rules, read_rule_files, rule_table as parse_rule_table
from quayflow.session import work_dir
from quayflow.sources.broker import add_text_columns, distinct_messages, read_broker_table, source_messages

PORT_CALL_TYPES = ["FTVD7D", "VDL24H"]
HEADER_AND_BODY = ["00", "10"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(read_broker_table(spark, table_path(data_dir, "edi_messages")))


def _port_call_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_records(_of_types(spark, data_dir, PORT_CALL_TYPES))


def _of_types(spark: SparkSession, data_dir: str, types: list[str]) -> DataFrame:
    """Messages of some types; others are left out before copies are dropped."""
    broker = read_broker_table(spark, table_path(data_dir, "edi_messages"))
    return distinct_messages(broker, types)


# --- sources and routing ----------------------------------------------------------


def source_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records as delivered: sequence and value, copies included."""
    return source_messages(read_broker_table(spark, table_path(data_dir, "edi_messages")))


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's type and branch: its rule type, ``too_short`` or ``unrouted``."""
    types = load_rules(spark, table_path(data_dir, "rule_files")).types
    m = add_text_columns(read_broker_table(spark, table_path(data_dir, "edi_messages")))
    branch = (
        F.when(too_short("raw", "text"), F.lit("too_short"))
        .when(F.col("msg_type").isin(types), F.col("msg_type"))
        .otherwise(F.lit("unrouted"))
    )
    return m.select("msg_seq", "msg_type", branch.alias("branch")).distinct()


def filter_known_types(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    """Messages whose type is in the given set (exact, case matters)."""
    return _of_types(spark, data_dir, types or PORT_CALL_TYPES).select("msg_seq", "msg_type", "raw")


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per type; too-short and NULL messages form the NULL row."""
    broker = add_text_columns(read_broker_table(spark, table_path(data_dir, "edi_messages")))
    m = broker.select("msg_seq", "msg_type").distinct()  # copies agree; texts are not shuffled
    return m.groupBy("msg_type").agg(F.count(F.lit(1)).alias("messages"))


def write_grouped_by_type(messages: DataFrame, out_dir: str) -> None:
    """Store messages in one folder per type (``msg_type=<type>``)."""
    m = messages.where(~too_short("raw", "text"))
    m.select("msg_seq", "raw", "msg_type").write.mode("overwrite").partitionBy("msg_type").parquet(out_dir)


def read_grouped_by_type(spark: SparkSession, out_dir: str, msg_type: str | None = None) -> DataFrame:
    """Read the per-type folders back; the type comes from the layout, as text."""
    schema = "msg_seq bigint, raw string, msg_type string"
    df = spark.read.schema(schema).parquet(out_dir)
    return df if msg_type is None else df.where(F.col("msg_type") == msg_type)


def group_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(work_dir(spark, "by_type"), "messages")
    write_grouped_by_type(_messages(spark, data_dir), out)
    return read_grouped_by_type(spark, out).select("msg_seq", "msg_type", "raw")


# --- tokenising --------------------------------------------------------------------


def split_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every message with text."""
    m = _messages(spark, data_dir).where(F.col("text").isNotNull())
    r = m.select("msg_seq", F.posexplode(split_records(F.col("text"))).alias("rec_no", "record"))
    return r.select("msg_seq", F.col("rec_no").cast("int"), record_tag(F.col("record")).alias("tag"), "record")


def _numbered_kept(records, tags):
    """Kept records with their position among all records: ``(rec_no, record)``."""
    numbered = F.transform(records, lambda r, i: F.struct(i.alias("rec_no"), r.alias("record")))
    return F.filter(numbered, lambda s: record_tag(s["record"]).isin(list(tags)))


def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and body records of port-call messages, in message order."""
    m = _port_call_messages(spark, data_dir)
    k = m.select("msg_seq", F.posexplode(_numbered_kept(F.col("records"), HEADER_AND_BODY)).alias("sel_no", "r"))
    return k.select(
        "msg_seq", F.col("sel_no").cast("int"), F.col("r.rec_no").cast("int").alias("rec_no"), F.col("r.record").alias("record")
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of each kept record."""
    m = _port_call_messages(spark, data_dir)
    k = m.select("msg_seq", F.posexplode(kept_records(F.col("records"), HEADER_AND_BODY)).alias("sel_no", "record"))
    f = k.select("msg_seq", "sel_no", F.posexplode(record_fields(F.col("record"))).alias("field_no", "field"))
    return f.select("msg_seq", F.col("sel_no").cast("int"), F.col("field_no").cast("int"), "field")


def flatten_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional row of each port-call message and its length."""
    m = _port_call_messages(spark, data_dir)
    f = m.select("msg_seq", flatten_fields(F.col("records"), HEADER_AND_BODY).alias("fields"))
    return f.select("msg_seq", "fields", F.size("fields").alias("n_fields"))


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional row followed by the text with quotes doubled."""
    m = _port_call_messages(spark, data_dir)
    row = F.array_append(flatten_fields(F.col("records"), HEADER_AND_BODY), doubled_quotes(F.col("text")))
    return m.select("msg_seq", row.alias("row")).select("msg_seq", "row", F.size("row").alias("n"))


def append_raw_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant row: each kept record's fields followed by the unchanged text."""
    m = _port_call_messages(spark, data_dir)
    row = F.flatten(
        F.transform(
            kept_records(F.col("records"), HEADER_AND_BODY),
            lambda r: F.array_append(record_fields(r), F.col("text")),
        )
    )
    return m.select("msg_seq", row.alias("row")).select("msg_seq", "row", F.size("row").alias("n"))


def positional_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row width per type as taken from the type's first message, and how many
    messages agree with it."""
    m = _port_call_messages(spark, data_dir)
    w = m.select("msg_seq", "msg_type", F.size(flatten_fields(F.col("records"), HEADER_AND_BODY)).alias("n"))
    firsts = w.groupBy("msg_type").agg(
        F.min("msg_seq").alias("first_msg_seq"), F.min_by("n", "msg_seq").cast("int").alias("width")
    )
    per_width = w.groupBy("msg_type", "n").agg(F.count(F.lit(1)).alias("c"))
    j = per_width.join(firsts, "msg_type")
    return j.groupBy("msg_type", "first_msg_seq", "width").agg(
        F.sum(F.when(F.col("n") == F.col("width"), F.col("c")).otherwise(0)).cast("long").alias("same_width"),
        F.sum(F.when(F.col("n") != F.col("width"), F.col("c")).otherwise(0)).cast("long").alias("other_width"),
    )


def positional_view(pipeline: Pipeline, msg_type: str, pass_no: int, view: str) -> DataFrame:
    """Register one type and pass as a view with columns ``q0..q{width}`` (the
    last holds the text with quotes doubled) for ad hoc SQL."""
    rs = pipeline.rules.by_type[msg_type]
    p = next(x for x in rs.passes if x.pass_no == pass_no)
    m = with_records(pipeline.messages.where(F.col("msg_type") == msg_type))
    f = m.select("msg_seq", flatten_fields(F.col("records"), p.records).alias("f"), "text")
    f = f.where(F.size("f") == p.width)
    cols = [F.get("f", i).alias(f"q{i}") for i in range(p.width)]
    cols.append(doubled_quotes(F.col("text")).alias(f"q{p.width}"))
    df = f.select("msg_seq", *cols)
    df.createOrReplaceTempView(view)
    return df


def sql_over_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc SQL over the positional rows of the FTVD7D first pass."""
    pl = Pipeline.from_dir(spark, data_dir)
    positional_view(pl, "FTVD7D", 1, "ftvd7d_pass1")
    return spark.sql(
        "SELECT msg_seq, q2 AS function, q13 AS movement, q10 AS name, q20 AS port "
        "FROM ftvd7d_pass1 WHERE q10 <> ''"
    )


def _first_pass_rows(spark: SparkSession, data_dir: str) -> tuple[Pipeline, DataFrame]:
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    cond = F.lit(False)
    for t, rs in pl.rules.by_type.items():
        cond = cond | ((F.col("msg_type") == t) & (F.col("pass_no") == rs.first_keyed_pass().pass_no))
    return pl, pl.passes.where(cond)


def project_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first pass's cells of each port-call message of the declared width."""
    _pl, p = _first_pass_rows(spark, data_dir)
    return p.where("width_ok").select("msg_seq", "msg_type", "cells")


def extract_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first pass as named fields per message."""
    pl, p = _first_pass_rows(spark, data_dir)
    names = ["function", "movement", "vessel_id", "name_cn", "name", "voyage", "date_a", "date_b", "port", "berth"]
    cols = []
    for n in names:
        expr = F.lit(None).cast("string")
        for t, rs in pl.rules.by_type.items():
            fp = rs.first_keyed_pass()
            if n in fp.names:
                expr = F.when(F.col("msg_type") == t, F.get("cells", fp.names.index(n))).otherwise(expr)
        cols.append(expr.alias(n))
    return p.where("width_ok").select("msg_seq", "msg_type", *cols)


def extract_multi_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass of each type's rules over the same messages, in one scan."""
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    return pl.passes.where("width_ok").select("msg_seq", "msg_type", "pass_no", "cells")


def explode_record_loop(spark: SparkSession, data_dir: str, msg_type: str = "EXPVSL") -> DataFrame:
    """One row per repeating ``11`` record with fields of its parent ``10`` record."""
    m = with_records(_messages(spark, data_dir).where(F.col("msg_type") == msg_type))
    parent = record_fields(F.get(F.filter("records", lambda r: record_tag(r) == "10"), 0))
    loops = F.filter("records", lambda r: record_tag(r) == "11")
    e = m.select("msg_seq", parent.alias("parent"), F.posexplode(loops).alias("loop_no", "rec"))
    f = record_fields(F.col("rec"))
    return e.select(
        "msg_seq",
        F.col("loop_no").cast("int"),
        F.get(f, 0).alias("port_code"),
        F.get(f, 1).alias("port_name"),
        F.get("parent", 0).alias("vslname"),
        F.get("parent", 3).alias("voyage"),
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, width and trailer checks per routed message; processing goes on."""
    pl = Pipeline.from_dir(spark, data_dir)
    m = with_records(pl.messages.where(F.col("msg_type").isin(pl.rules.types)))
    recs = F.filter("records", lambda r: F.trim(r) != "")
    first, last = F.get(recs, 0), F.get(recs, F.size(recs) - 1)
    header_ok = F.coalesce((record_tag(first) == "00") & (F.get(record_fields(first), 0) == F.col("msg_type")), F.lit(False))
    trailer_ok = F.coalesce(
        (record_tag(last) == "99") & (parse_int(F.get(record_fields(last), 0)) == F.size(recs)), F.lit(False)
    )
    width = F.lit(None).cast("int")
    rec_sel = None
    for t, rs in pl.rules.by_type.items():
        fp = rs.first_keyed_pass()
        n = F.size(flatten_fields(F.col("records"), fp.records)) == F.lit(fp.width)
        rec_sel = F.when(F.col("msg_type") == t, n) if rec_sel is None else rec_sel.when(F.col("msg_type") == t, n)
    width_ok = F.coalesce(rec_sel, F.lit(False)) if rec_sel is not None else width.isNotNull()
    v = m.select("msg_seq", "msg_type", header_ok.alias("header_ok"), width_ok.alias("width_ok"), trailer_ok.alias("trailer_ok"))
    failed = F.filter(
        F.array(
            F.when(~F.col("header_ok"), F.lit("header")),
            F.when(~F.col("width_ok"), F.lit("width")),
            F.when(~F.col("trailer_ok"), F.lit("trailer")),
        ),
        lambda x: x.isNotNull(),
    )
    return v.withColumn("failed", failed)


# --- rules and dispatch ------------------------------------------------------------


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case of every rule document, parsed in Spark."""
    return parse_rule_table(read_rule_files(spark, table_path(data_dir, "rule_files")))


def dispatch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    _pl, p = _first_pass_rows(spark, data_dir)
    return p.where("width_ok").select("msg_seq", "msg_type", "key_text", "dispatch_key")


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (message, case) a keyed pass fires; one message may fire several."""
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    fired = pl.fired.where("keyed")
    return fired.select("msg_seq", "msg_type", "pass_no", "case_no", "dispatch_key")


def match_unconditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case of every pass without factors, for each row that pass extracts."""
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    return pl.fired.where(~F.col("keyed")).select("msg_seq", "msg_type", "pass_no", "case_no")


def unmatched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed-pass messages whose key is no integer (bad_key) or fires no case (no_rule)."""
    pl, p = _first_pass_rows(spark, data_dir)
    r = p.where("width_ok").select("msg_seq", "msg_type", "key_text", pl.pass_reject_reason().alias("reason"), "raw")
    return r.where(F.col("reason").isin("bad_key", "no_rule"))


def bind_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    return pl.fired.select("msg_seq", "pass_no", "case_no", bound_arguments().alias("args"))


def render_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    return pl.fired.select(
        "msg_seq", "pass_no", "case_no", render_statement(F.col("sql"), bound_arguments()).alias("statement")
    )


def audit_rows(pl: Pipeline) -> DataFrame:
    """One audit row per (message, pass of its width): cells and rendered statements.

    Fired cases are picked inside the row from a literal array of the pass's
    cases, so the audit needs no shuffle and keeps one row per (message, pass)."""
    per = None
    for t, rs in pl.rules.by_type.items():
        for p in rs.passes:
            arr = F.array(
                *[
                    F.struct(
                        F.lit(c.case_no).alias("case_no"),
                        F.lit(c.value).cast("int").alias("value"),
                        F.lit(c.sql).alias("sql"),
                        F.array(*[F.lit(i) for i in c.vs]).cast("array<int>").alias("vs"),
                    )
                    for c in sorted(p.cases, key=lambda c: c.case_no)
                ]
            )
            cond = (F.col("msg_type") == t) & (F.col("pass_no") == p.pass_no)
            per = F.when(cond, arr) if per is None else per.when(cond, arr)
    rows = pl.passes.where("width_ok")
    fired = F.filter(per, lambda c: ~F.col("keyed") | (c["value"] == F.col("dispatch_key")))
    stmts = F.transform(
        fired,
        lambda c: render_statement(c["sql"], F.transform(c["vs"], lambda i: F.get(F.col("cells"), i))),
    )
    return rows.select("msg_seq", "pass_no", "cells", F.coalesce(stmts, F.array().cast("array<string>")).alias("statements"))


def sink_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the audit rows to an audit table and return what it holds."""
    pl = Pipeline.from_dir(spark, data_dir).port_call_pipeline()
    out = os.path.join(work_dir(spark, "audit"), "audit_log")
    audit_rows(pl).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def custom_message_type(spark: SparkSession, data_dir: str, msg_type: str = "EXPVSL") -> DataFrame:
    """A new message type processed by its rule file alone: export voyages, written
    as their own table."""
    pl = Pipeline.from_dir(spark, data_dir, types=[msg_type])
    rs = pl.rules.by_type[msg_type]
    target = next(iter(rs.targets))
    out = os.path.join(work_dir(spark, target), target)
    pl.inserted_rows(target).write.parquet(out)
    return spark.read.parquet(out)


# --- monitoring ---------------------------------------------------------------------


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical port-call texts sent under two or more sequence numbers.

    Groups on a SHA-256 digest of the text, so the shuffle carries 32 bytes per
    message rather than the text; copies within a map task collapse first."""
    m = _of_types(spark, data_dir, PORT_CALL_TYPES)
    g = m.groupBy(F.sha2(F.col("text"), 256).alias("h")).agg(
        F.min("msg_seq").alias("first_msg_seq"),
        F.max("msg_seq").alias("last_msg_seq"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.where(F.col("copies") >= 2).select("first_msg_seq", "last_msg_seq", "copies")


def _with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with their header time; copies agree, so texts are not shuffled."""
    m = with_records(add_text_columns(read_broker_table(spark, table_path(data_dir, "edi_messages"))))
    m = m.select("msg_seq", "msg_type", "received_at", header_time(F.col("records")).alias("header_at"))
    return m.dropDuplicates(["msg_seq"])


def late_messages(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Messages that reached the broker more than ``minutes`` after their header time."""
    m = _with_header(spark, data_dir)
    lag_us = F.unix_micros("received_at") - F.unix_micros("header_at")
    return m.where(lag_us > F.lit(minutes * 60 * 1_000_000)).select(
        "msg_seq", "msg_type", F.floor(lag_us / F.lit(60_000_000)).cast("long").alias("lag_minutes")
    )


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of arrival delay (seconds) per type; exact counts."""
    m = _with_header(spark, data_dir).where(F.col("header_at").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("header_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    g = m.groupBy("msg_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "msg_type", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99")
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker redelivery per topic and partition."""
    b = read_broker_table(spark, table_path(data_dir, "edi_messages"))
    g = b.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("msg_seq").alias("distinct_messages")
    )
    return g.withColumn("redelivered", F.col("records") - F.col("distinct_messages"))


def header_hours(messages: DataFrame) -> DataFrame:
    """``(msg_seq, msg_type, hour_start)`` for messages with a header time."""
    m = with_records(messages)
    return m.select("msg_seq", "msg_type", header_hour(F.col("records")).alias("hour_start")).where(
        F.col("hour_start").isNotNull()
    )


HEADER_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("msg_type", T.StringType()),
        T.StructField("messages", T.LongType()),
    ]
)
