"""Planning reports over the finished port-call table and the vessel lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.text import record_fields, record_tag
from quayflow.jobs.port_calls import port_calls, valid_date
from quayflow.plans.extract import with_records
from quayflow.plans.pipeline import table_path
from quayflow.sources.broker import distinct_messages, read_broker_table

#: Vessel list types and the direction of the voyages they announce.
LISTS = {"EXPVSL": "export", "IMPVSL": "import"}


def berth_stays(calls: DataFrame) -> DataFrame:
    """Live calls with a berth and valid dates: their columns, ``first`` and ``last`` day."""
    dated = calls.withColumns({"first": valid_date("berpln"), "last": valid_date("unberpln")})
    return dated.where("canceled = 9 AND berthcode IS NOT NULL AND first <= last")


def days_in_use(stays: DataFrame) -> DataFrame:
    """How many ``berths`` are in use on each ``day``, and by how many ``calls``.

    Only the days on which something begins or ends are counted; the days between them
    have the same numbers.  A berth's stays are put together first, so it counts once."""
    berth = ["port", "berthcode"]
    # One row for each berth and first day, however many calls a berth has.
    merged = stays.groupBy(*berth, "first").agg(F.max("last").alias("last"))
    so_far = f"OVER (PARTITION BY {', '.join(berth)} ORDER BY first"
    merged = merged.selectExpr("*", f"max(last) {so_far} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached")
    merged = merged.selectExpr("*", f"count(CASE WHEN reached IS NULL OR first > reached THEN 1 END) {so_far}) AS run")
    merged = merged.groupBy(*berth, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def changes(intervals: DataFrame, berths: int, calls: int) -> DataFrame:
        return intervals.selectExpr(f"inline(array(struct(first AS day, {berths} AS berths, {calls} AS calls), struct(last + 1 AS day, -{berths} AS berths, -{calls} AS calls)))")

    daily = changes(merged, 1, 0).unionByName(changes(stays, 0, 1)).groupBy("day").agg(F.sum("berths").alias("berths"), F.sum("calls").alias("calls"))
    # At most one row for each day of the calendar.
    totals = daily.selectExpr("day", "lead(day) OVER (ORDER BY day) AS until", "sum(berths) OVER (ORDER BY day) AS berths", "sum(calls) OVER (ORDER BY day) AS calls")
    return totals.where("calls > 0").selectExpr("explode(sequence(day, until - 1)) AS day", "berths", "calls")


def berth_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Berths in use on each day, from planned berthing to planned unberthing of live calls."""
    return days_in_use(berth_stays(port_calls(spark, data_dir)))


def announced_voyages(messages: DataFrame) -> DataFrame:
    """``direction``, ``vslname`` and ``voyage`` of each vessel list, from its first ``10`` record."""
    body = record_fields(F.get(F.filter("records", lambda r: record_tag(r) == "10"), 0))
    direction = F.create_map(*(F.lit(x) for pair in LISTS.items() for x in pair))[F.col("msg_type")]
    listed = with_records(messages).select(direction.alias("direction"), body.alias("body"))
    return listed.select("direction", F.get("body", 0).alias("vslname"), F.get("body", 3).alias("voyage"))


def voyage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages announced in vessel lists against live port calls, with what is missing on either side."""
    broker = read_broker_table(spark, table_path(data_dir, "edi_messages"))
    lists = announced_voyages(distinct_messages(broker, list(LISTS)))
    calls = port_calls(spark, data_dir).where("canceled = 9").selectExpr(
        "vslname", "inline(array(struct('export' AS direction, expvoy AS voyage), struct('import' AS direction, impvoy AS voyage)))"
    )
    both = lists.selectExpr("*", "1 AS listed", "0 AS called").unionByName(calls.selectExpr("*", "0 AS listed", "1 AS called"))
    counted = both.where("vslname <> '' AND voyage <> ''").groupBy("direction", "vslname", "voyage").agg(F.sum("listed").alias("announcements"), F.sum("called").alias("calls"))
    status = "CASE WHEN calls = 0 THEN 'list_only' WHEN announcements = 0 THEN 'calls_only' ELSE 'matched' END AS status"
    return counted.selectExpr("*", status)
