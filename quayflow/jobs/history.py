"""How port calls came to be as they are: their versions, and what-if replays.

Every function takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.jobs.port_calls import case_filter, port_call_pipeline, read_base, rule_cases, valid_date
from quayflow.operators.fold import apply_ordered_changes
from quayflow.plans.pipeline import PORT_CALLS, Pipeline
from quayflow.plans.rules import Rules, passes_into, without_cases
from quayflow.session import work_dir


def port_call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each port call with the period it was valid, written as a table."""
    out = os.path.join(work_dir(spark, "port_call_history"), "port_call_history")
    port_call_pipeline(spark, data_dir).versions().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- replays ------------------------------------------------------------------------


def differing_values(one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """One row per id and column whose values differ (NULL equals NULL), as text."""
    columns = [c for c in one.columns if c != "id"]
    pairs = ", ".join(f"named_struct('column_name', '{c}', 'a', CAST(a.{c} AS STRING), 'b', CAST(b.{c} AS STRING))" for c in columns)
    joined = one.alias("a").join(other.alias("b"), "id").selectExpr("id", "a.vslname AS vslname", f"filter(array({pairs}), c -> NOT c.a <=> c.b) AS changes")
    return joined.selectExpr("id", "vslname", "inline(changes)").selectExpr("id", "column_name", "vslname", f"a AS {names[0]}", f"b AS {names[1]}")


def compare_rules(pipeline: Pipeline, changed: Rules) -> DataFrame:
    """Port calls that come out differently under changed rules.

    The changed rules must cut messages in the same way and make the same inserts; the
    messages are extracted once and replayed twice."""
    pipeline = replace(pipeline, rules=passes_into(pipeline.rules, PORT_CALLS), _cache={})
    pipeline.share_passes()
    other = Pipeline(pipeline.spark, pipeline.broker, changed, pipeline.n_id_buckets, pipeline.fold_partitions)
    other.__dict__ |= {"passes": pipeline.passes, "splits": pipeline.splits}
    return differing_values(pipeline.port_calls(), other.port_calls(), ("value_now", "value_changed"))


def rule_change_impact(spark: SparkSession, data_dir: str, msg_type: str = "VDL24H", dropped: tuple[int, ...] = (51, 52)) -> DataFrame:
    """What would change in the port-call table if some rules were dropped: here the voids."""
    pipeline = port_call_pipeline(spark, data_dir)
    return compare_rules(pipeline, without_cases(pipeline.rules, msg_type, list(dropped)))


# --- updates without effect ------------------------------------------------------------


def _alike(name: str) -> str:
    """A name without outer spaces and with A to Z in lower case."""
    return f"translate(trim(BOTH ' ' FROM {name}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that matched no port call, with the likely cause.

    For a lost update, each name that differs only in outer spaces or the case of A to Z
    is asked whether it had a matching call at that moment.  The questions are put into
    the change log of those names, as updates without effect, and the log is applied again.
    """
    pipeline, base = port_call_pipeline(spark, data_dir), read_base(spark, data_dir)
    order = ["msg_seq", "pass_no", "case_no"]
    # The log is extracted once, for both times that it is applied and for the names.
    changes, machine = pipeline.target_log(PORT_CALLS), pipeline.state_machine()
    partitions = pipeline.partitions_for(pipeline.accepted_changes(PORT_CALLS))
    lost = apply_ordered_changes(changes, machine, base, partitions).updates.where("rows_matched = 0").select(*order, "msg_type", F.col("key").alias("vslname")).checkpoint()
    inserted = pipeline.accepted_changes(PORT_CALLS).where("is_insert").selectExpr("key AS name", "msg_seq AS since")
    names = inserted.unionByName(base.selectExpr("vslname AS name", "CAST(NULL AS BIGINT) AS since")).groupBy("name")
    # Rows are never deleted, so a name is known from its first row on.
    names = names.agg(F.when(F.count("since") == F.count("*"), F.min("since")).alias("since")).withColumn("alike", F.expr(_alike("name"))).checkpoint()
    questions = lost.withColumn("alike", F.expr(_alike("vslname"))).join(names, "alike").where("name <> vslname").select(*order, "msg_type", "name").checkpoint()

    asked = questions.select(F.col("name").alias("key")).distinct()
    log = changes.join(asked, "key", "left_semi").withColumn("asks", F.lit(False))
    number = "CASE " + " ".join(f"WHEN msg_type = '{t}' AND pass_no = {p} AND case_no = {c} THEN {i + len(machine.cases)}" for i, (t, p, c) in enumerate(machine.cases)) + " END"
    rows = questions.selectExpr("name AS key", *order, "msg_type", "false AS is_insert", f"{number} AS upd", "true AS asks")
    rows = log.unionByName(rows, allowMissingColumns=True)
    answers = apply_ordered_changes(rows, machine.with_questions(), base.join(asked, F.col("vslname") == F.col("key"), "left_semi"), partitions).updates
    near = answers.where("asks AND rows_matched > 0").groupBy(*order).agg(F.sort_array(F.collect_set("key")).alias("near_names"))

    known = lost.join(names, F.col("vslname") == F.col("name")).where("since IS NULL OR since < msg_seq").select(*order, F.lit(True).alias("known"))
    cause = "CASE WHEN near_names IS NOT NULL THEN 'name_variant' WHEN known THEN 'no_matching_call' ELSE 'unknown_vessel' END AS cause"
    found = lost.join(near, order, "left").join(known, order, "left")
    return found.selectExpr(*order, "vslname", cause, "coalesce(near_names, CAST(array() AS ARRAY<STRING>)) AS near_names")


# --- forecasts against confirmations ---------------------------------------------------


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far planned berthing moved, per port, between the forecast that announced a live
    call and the last confirmation that changed it."""
    pipeline = port_call_pipeline(spark, data_dir)
    log, result = pipeline.fold_with_steps()
    forecast = case_filter("FTVD7D", rule_cases(pipeline, "FTVD7D", 91, "insert"))
    confirmation = case_filter("VDL24H", rule_cases(pipeline, "VDL24H", 91, "update"))
    first = log.where(F.col("is_insert") & forecast).select("id", valid_date("berpln").alias("first"))
    last = result.inserted.where("canceled = '9'").select("id", "port", valid_date("berpln").alias("last"))
    confirmed = result.steps.where(confirmation).select("id").distinct()
    slips = last.join(first, "id").join(confirmed, "id", "left_semi").select("port", F.datediff("last", "first").alias("slip")).where("slip IS NOT NULL")
    return slips.groupBy("port").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("slip") < 0).alias("earlier"),
        F.count_if(F.col("slip") == 0).alias("on_day"),
        F.count_if(F.col("slip") > 0).alias("later"),
        F.avg("slip").alias("mean_slip_days"),
    )
