"""Port-call jobs: the final port-call table and everything derived from it.

Every function takes a SparkSession and the folder holding the input tables
(``edi_messages``, ``rule_files``, ``port_calls_base``) and returns a DataFrame.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.text import empty_as_null
from quayflow.operators.ids import dense_ids
from quayflow.plans.extract import set_value
from quayflow.plans.pipeline import ARCHIVE, PORT_CALLS, Pipeline, table_path
from quayflow.session import work_dir

AS_OF_DEFAULT = datetime.datetime(2026, 2, 15, tzinfo=datetime.timezone.utc)

PORT_CALL_COLUMNS = [
    "id",
    "vslid",
    "vslname",
    "vslnamecn",
    "expvoy",
    "impvoy",
    "berpln",
    "unberpln",
    "port",
    "berthcode",
    "beract",
    "unberact",
    "flag",
    "canceled",
]


def port_call_pipeline(spark: SparkSession, data_dir: str) -> Pipeline:
    """The run over every rule type that writes ``port_calls`` (forecasts and
    confirmations); other message types are ignored."""
    return Pipeline.from_dir(spark, data_dir).port_call_pipeline()


def read_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "port_calls_base")).select(*PORT_CALL_COLUMNS)


# --- the flagship ------------------------------------------------------------------


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every port call after all messages, from an empty table."""
    return port_call_pipeline(spark, data_dir).port_calls().select(*PORT_CALL_COLUMNS)


def run_port_calls_load(pipeline: Pipeline, out_dir: str) -> dict[str, str]:
    """Batch job: write ``port_calls``, ``message_archive`` and ``rejects`` under
    ``out_dir``.  Each output is overwritten, so a re-run replaces it."""
    paths = {
        name: os.path.join(out_dir, name) for name in ("port_calls", "message_archive", "rejects")
    }
    pipeline.share_extraction()
    pipeline.port_calls().select(*PORT_CALL_COLUMNS).write.mode("overwrite").parquet(
        paths["port_calls"]
    )
    pipeline.archive().write.mode("overwrite").parquet(paths["message_archive"])
    pipeline.rejects().write.mode("overwrite").parquet(paths["rejects"])
    pipeline.release()
    return paths


def port_calls_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job into a fresh output folder and return the written table."""
    out = work_dir(spark, "port_calls_load")
    paths = run_port_calls_load(port_call_pipeline(spark, data_dir), out)
    return spark.read.parquet(paths["port_calls"])


def port_calls_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all messages on top of the existing table; write the new version
    beside the old one (which stays readable) and return it."""
    pl = port_call_pipeline(spark, data_dir)
    base = read_base(spark, data_dir)
    out = os.path.join(work_dir(spark, "port_calls_versions"), "version=1")
    pl.port_calls(base=base).select(*PORT_CALL_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def port_calls_as_of(
    spark: SparkSession, data_dir: str, cut: datetime.datetime = AS_OF_DEFAULT
) -> DataFrame:
    """The table as it stood at an arrival time: only messages received before it.
    The cut is an instant, so the filter reaches the Parquet scan."""
    pl = port_call_pipeline(spark, data_dir)
    before = pl.broker.where(F.col("received_at") < F.lit(cut))
    return Pipeline(spark, before, pl.rules).port_calls().select(*PORT_CALL_COLUMNS)


# --- table maintenance -------------------------------------------------------------


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing rows plus one row per accepted insert (no updates, no dedup)."""
    pl = port_call_pipeline(spark, data_dir)
    base = read_base(spark, data_dir)
    top = base.agg(F.max("id")).first()[0] or 0
    log = pl.target_log(PORT_CALLS, int(top) + 1, actions=("insert",))
    tgt = pl.state_machine().target
    new = log.select(
        "id",
        *[
            (F.col(c).cast("int") if tgt.column(c).type == "int" else F.col(c)).alias(c)
            for c in tgt.column_names
        ],
    )
    return base.unionByName(new).select(*PORT_CALL_COLUMNS)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing rows after every accepted update, in order; inserts ignored."""
    pl = port_call_pipeline(spark, data_dir)
    return pl.port_calls(base=read_base(spark, data_dir), actions=("update",)).select(
        *PORT_CALL_COLUMNS
    )


def apply_ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing rows and inserts after every accepted change, in order."""
    pl = port_call_pipeline(spark, data_dir)
    return pl.port_calls(base=read_base(spark, data_dir)).select(*PORT_CALL_COLUMNS)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids per target table for every accepted insert, in change order."""
    pl = port_call_pipeline(spark, data_dir)
    ins = pl.changes.where(
        F.col("accepted") & (F.col("action") == "insert") & F.col("target").isin(PORT_CALLS, ARCHIVE)
    ).select("target", "msg_seq", "pass_no", "case_no")
    return dense_ids(ins, ["msg_seq", "pass_no", "case_no"], pl.splits, 1, "id", ["target"])


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fired change with its constraint verdict and failing columns."""
    pl = port_call_pipeline(spark, data_dir)
    return pl.changes.select("msg_seq", "pass_no", "case_no", "target", "accepted", "failed")


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes set aside for a broken limit (first failing column); written to a
    quarantine table and returned."""
    pl = port_call_pipeline(spark, data_dir)
    q = pl.failed_changes().select(
        "msg_seq", "pass_no", "case_no", "target", F.get("failed", 0).alias("column"), "raw"
    )
    out = os.path.join(work_dir(spark, "quarantine"), "quarantine")
    q.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def message_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows (appended to the archive table) and returned."""
    pl = port_call_pipeline(spark, data_dir)
    out = os.path.join(work_dir(spark, "archive"), "message_archive")
    pl.archive().write.mode("append").parquet(out)
    return spark.read.parquet(out)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused messages and changes, written to the rejects table and returned."""
    pl = port_call_pipeline(spark, data_dir)
    out = os.path.join(work_dir(spark, "rejects"), "rejects")
    pl.rejects().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refusals per (type, pass, reason), to watch input quality."""
    pl = port_call_pipeline(spark, data_dir)
    return pl.rejects(with_type=True).groupBy("msg_type", "pass_no", "reason").agg(
        F.count(F.lit(1)).alias("refusals"), F.countDistinct("msg_seq").alias("messages")
    )


# --- per-rule views ----------------------------------------------------------------


def rule_cases(pl: Pipeline, msg_type: str, value: int, action: str) -> list[tuple[int, int]]:
    rs = pl.rules.by_type[msg_type]
    return [
        (p.pass_no, c.case_no)
        for p in rs.passes
        for c in p.cases
        if c.value == value and c.action == action and c.target == PORT_CALLS
    ]


def case_filter(msg_type: str, cases: list[tuple[int, int]]):
    cond = F.lit(False)
    for p, c in cases:
        cond = cond | ((F.col("pass_no") == p) & (F.col("case_no") == c))
    return (F.col("msg_type") == msg_type) & cond


def _applied_updates(spark: SparkSession, data_dir: str, msg_type: str, value: int) -> DataFrame:
    pl = port_call_pipeline(spark, data_dir)
    res = pl.fold(PORT_CALLS)
    # the name cell as written: an empty name (which matches nothing) stays empty text
    return res.updates.where(case_filter(msg_type, rule_cases(pl, msg_type, value, "update"))).withColumn(
        "vslname", F.coalesce(F.col("key"), F.lit(""))
    )


def _accepted_inserts(spark: SparkSession, data_dir: str, msg_type: str, value: int) -> DataFrame:
    pl = port_call_pipeline(spark, data_dir)
    cases = rule_cases(pl, msg_type, value, "insert")
    ch = pl.changes.where(F.col("accepted") & (F.col("target") == PORT_CALLS) & case_filter(msg_type, cases))
    return ch


def _insert_view(ch: DataFrame, cols: list[str]) -> DataFrame:
    out = [F.col("msg_seq")]
    for c in cols:
        v = set_value(c)
        out.append((v.cast("int") if c in ("flag", "canceled") else v).alias(c))
    return ch.select(*out)


def forecast_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """FTVD7D key 91: each accepted insert of a new open call."""
    ch = _accepted_inserts(spark, data_dir, "FTVD7D", 91)
    return _insert_view(ch, ["vslid", "vslnamecn", "vslname", "impvoy", "berpln", "port", "flag", "canceled"])


def shift_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """VDL24H key 93, second half: the inserted shift row."""
    ch = _accepted_inserts(spark, data_dir, "VDL24H", 93)
    return _insert_view(ch, ["vslid", "vslnamecn", "vslname", "impvoy", "berpln", "flag", "canceled"])


def forecast_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """FTVD7D key 92: open calls closed, with the rows each update matched."""
    u = _applied_updates(spark, data_dir, "FTVD7D", 92)
    return u.select("msg_seq", "vslname", "expvoy", "unberpln", "rows_matched")


def forecast_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """FTVD7D key 31: open live calls withdrawn."""
    u = _applied_updates(spark, data_dir, "FTVD7D", 31)
    return u.select("msg_seq", "vslname", "rows_matched")


def confirm_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """VDL24H key 91: open calls amended with voyage, berthing date and berth."""
    u = _applied_updates(spark, data_dir, "VDL24H", 91)
    return u.select("msg_seq", "vslname", "impvoy", "berpln", "berthcode", "rows_matched")


def confirm_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """VDL24H key 92: open calls closed."""
    u = _applied_updates(spark, data_dir, "VDL24H", 92)
    return u.select("msg_seq", "vslname", "expvoy", "unberpln", "rows_matched")


def shift_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """VDL24H key 93, first half: open calls closed as shifted."""
    u = _applied_updates(spark, data_dir, "VDL24H", 93)
    return u.select("msg_seq", "vslname", "unberpln", "rows_matched")


def void_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """VDL24H key 52: every live call of the vessel voided."""
    u = _applied_updates(spark, data_dir, "VDL24H", 52)
    return u.select("msg_seq", "vslname", "rows_matched")


def void_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """VDL24H key 51: every live call of the vessel voided, like key 52."""
    u = _applied_updates(spark, data_dir, "VDL24H", 51)
    return u.select("msg_seq", "vslname", "rows_matched")


def _archive_of(spark: SparkSession, data_dir: str, msg_type: str) -> DataFrame:
    pl = port_call_pipeline(spark, data_dir)
    ch = pl.changes.where(
        F.col("accepted")
        & (F.col("target") == ARCHIVE)
        & (F.col("action") == "insert")
        & (F.col("msg_type") == msg_type)
    )
    return ch.select("msg_seq", set_value("vslname").alias("vslname"), set_value("content").alias("content"))


def archive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every FTVD7D message archived with its (Latin) vessel name."""
    return _archive_of(spark, data_dir, "FTVD7D")


def archive_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every VDL24H message archived with the name its rule points at."""
    return _archive_of(spark, data_dir, "VDL24H")


# --- analytics over the final table -----------------------------------------------


def open_calls_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, live calls per port (NULL port is its own row)."""
    pc = port_calls(spark, data_dir)
    return (
        pc.where((F.col("flag") == 1) & (F.col("canceled") == 9))
        .groupBy("port")
        .agg(F.count(F.lit(1)).alias("open_calls"), F.countDistinct("vslname").alias("vessels"))
    )


def vessel_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's calls by state, with its latest planned berthing."""
    pc = port_calls(spark, data_dir)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    live = F.col("canceled") == 9
    return pc.groupBy("vslname").agg(
        F.count(F.lit(1)).alias("calls"),
        n((F.col("flag") == 1) & live).alias("open"),
        n((F.col("flag") == 2) & live).alias("closed"),
        n((F.col("flag") == 3) & live).alias("shifted"),
        n(F.col("canceled") == 3).alias("withdrawn"),
        n(F.col("canceled") == 5).alias("voided"),
        F.max("berpln").alias("last_berpln"),
    )


def valid_date(c: str):
    col = F.col(c)
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def call_stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned stay of each call in whole days, where both dates are valid."""
    pc = port_calls(spark, data_dir)
    b, u = valid_date("berpln"), valid_date("unberpln")
    return pc.where(b.isNotNull() & u.isNotNull()).select(
        "id", "vslname", "port", F.datediff(u, b).cast("int").alias("stay_days")
    )


def vessels_per_port_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced arrivals per port with an approximate distinct-vessel count."""
    pl = port_call_pipeline(spark, data_dir)
    rs = pl.rules.by_type["FTVD7D"]
    p = rs.first_keyed_pass()
    name_i, port_i = p.names.index("name"), p.names.index("port")
    rows = pl.passes.where(
        (F.col("msg_type") == "FTVD7D")
        & (F.col("pass_no") == p.pass_no)
        & F.col("width_ok")
        & (F.col("dispatch_key") == 91)
    )
    return rows.groupBy(empty_as_null(F.get("cells", port_i)).alias("port")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.approx_count_distinct(F.get("cells", name_i), 0.01).cast("double").alias("vessels"),
    )


def top_vessels_by_messages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The vessel names with the most port-call messages (hot keys)."""
    pl = port_call_pipeline(spark, data_dir)
    firsts = []
    for t, rs in pl.rules.by_type.items():
        p = rs.first_keyed_pass()
        firsts.append(((F.col("msg_type") == t) & (F.col("pass_no") == p.pass_no), p.names.index("name")))
    name = F.lit(None).cast("string")
    keep = F.lit(False)
    for cond, i in firsts:
        name = F.when(cond, F.get("cells", i)).otherwise(name)
        keep = keep | cond
    rows = pl.passes.where(keep & F.col("width_ok")).select("msg_seq", name.alias("vessel"))
    counts = rows.where(F.col("vessel") != "").groupBy("vessel").agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = counts.orderBy(F.desc("messages"), F.asc("vessel")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int")
    )
    return ranked.select("rank", "vessel", "messages")


def _rank_window():
    from pyspark.sql import Window

    # ranks the k rows already cut by the top-k limit
    return Window.orderBy(F.desc("messages"), F.asc("vessel"))


def filter_field_equals(spark: SparkSession, data_dir: str, number: int = 110924) -> DataFrame:
    """Forecast messages whose port field (q20) equals a number, leading zeros ignored."""
    pl = port_call_pipeline(spark, data_dir)
    p = pl.rules.by_type["FTVD7D"].first_keyed_pass()
    from quayflow.functions.text import flatten_fields
    from quayflow.plans.extract import with_records

    msgs = with_records(pl.messages.where(F.col("msg_type") == "FTVD7D"))
    f = msgs.select("msg_seq", flatten_fields(F.col("records"), p.records).alias("q"))
    f = f.where(F.size("q") == p.width)
    q20 = F.get("q", 20)
    as_number = F.when(q20.rlike(r"^[+-]?[0-9]+$"), q20.try_cast("decimal(38,0)"))
    return f.where(as_number == F.lit(number)).select(
        "msg_seq", F.get("q", 10).alias("name"), q20.alias("port")
    )



def port_call_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applied change log of the port-call table, for auditing it: every
    accepted insert with the id it created, and every accepted update with the
    number of rows it matched at that moment, in change order."""
    pl = port_call_pipeline(spark, data_dir)
    res = pl.fold(PORT_CALLS)
    inserts = res.inserted.select(
        "msg_seq",
        "pass_no",
        "case_no",
        "msg_type",
        F.lit("insert").alias("action"),
        F.col("vslname"),
        F.col("id").cast("long").alias("id"),
        F.lit(1).cast("long").alias("rows_matched"),
    )
    updates = res.updates.select(
        "msg_seq",
        "pass_no",
        "case_no",
        "msg_type",
        F.lit("update").alias("action"),
        F.coalesce(F.col("key"), F.lit("")).alias("vslname"),
        F.lit(None).cast("long").alias("id"),
        F.col("rows_matched").cast("long").alias("rows_matched"),
    )
    return inserts.unionByName(updates)
