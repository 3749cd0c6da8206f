"""Work that must be done once per message, whatever reads its result."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from quayflow.jobs.messages import arrival_lag_quantiles
from quayflow.plans.extract import render_statement
from quayflow.plans.pipeline import PORT_CALLS, Pipeline, table_path
from quayflow.plans.plain_rules import logged_statements
from quayflow.sources.broker import EDI_MESSAGES_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """The rules beside two messages, one of them delivered twice (made up for the test)."""
    text = "00:FTVD7D:R:3:G:P:202601010004:O'10:x'99:3'"
    rows = [(n, "t", 0, n, None, text, None) for n in (1, 2, 2)]
    spark.createDataFrame(rows, EDI_MESSAGES_SCHEMA).write.parquet(table_path(str(tmp_path), "edi_messages"))
    shutil.copyfile(table_path(sf0001, "rule_files"), tmp_path / "rule_files.parquet")
    return str(tmp_path)


def test_template_is_split_once(spark):
    rows = spark.createDataFrame([("a %s, %s.", ["1", "%s", "more"]), ("%s%s", ["1"]), ("none", None), (None, None)], "t string, args array<string>")
    out = rows.select(render_statement(F.col("t"), F.col("args")).alias("s"))
    assert [r.s for r in out.collect()] == ["a 1, %s.", "1", "none", ""]
    assert _plan(out).count("split(") == 1


def test_texts_are_not_shuffled_for_arrival_lags(spark, folder):
    plan = _plan(arrival_lag_quantiles(spark, folder))
    assert "first(raw" not in plan and "first(text" not in plan


def test_fields_are_cut_once_per_plain_pass(spark):
    messages = spark.createDataFrame([(1, "ABCDEF", "00:ABCDEF:7'10:x:y'")], "msg_seq long, msg_type string, text string")
    case = "array<struct<case_no: int, value: bigint, sql: string, vs: array<int>>>"
    rules = spark.createDataFrame(
        [("ABCDEF", 1, ["10"], [0, 2], [], [(1, None, "%s|%s", [0, 1])], 2)],
        f"msg_type string, pass_no int, tags array<string>, positions array<int>, factors array<int>, cases {case}, width int",
    )
    out = logged_statements(messages, rules)
    assert [r.statement for r in out.collect()] == ["x|00:ABCDEF:7''10:x:y''"]
    assert _plan(out).count("flatten(") == 1


def test_accepted_changes_are_extracted_once(spark, folder):
    pipeline = Pipeline.from_dir(spark, folder).port_call_pipeline()
    kept = pipeline.accepted_changes(PORT_CALLS)
    pipeline.target_log(PORT_CALLS)
    assert pipeline.accepted_changes(PORT_CALLS) is kept
    pipeline.release()
    assert pipeline.accepted_changes(PORT_CALLS) is not kept


def test_a_task_gets_few_changes(spark, folder):
    pipeline = Pipeline.from_dir(spark, folder)
    log = spark.range(1)
    pipeline._cache[("rows", id(log))] = 60_000_000
    assert pipeline.partitions_for(log) >= 300


def test_messages_are_cut_without_patterns(spark, folder):
    changes = Pipeline.from_dir(spark, folder).port_call_pipeline().changes
    assert "regexp_replace" not in _plan(changes)


def test_records_are_cut_once_for_all_passes(spark, folder):
    """One split into records, and one of each record into fields."""
    assert _plan(Pipeline.from_dir(spark, folder).port_call_pipeline().changes).count("split(") == 2


def test_a_target_is_changed_from_its_own_passes_only(spark, folder):
    """Port calls do not need the pass that archives the text."""
    pipeline = Pipeline.from_dir(spark, folder).port_call_pipeline()
    cut = [_plan(changes).count("named_struct(pass_no") for changes in (pipeline.changes_of(PORT_CALLS), pipeline.changes)]
    assert cut == [2, 4]


def test_values_are_read_once_for_all_outputs(spark, folder):
    """Port calls, archive and rejects read kept values, not kept messages."""
    pipeline = Pipeline.from_dir(spark, folder).port_call_pipeline()
    pipeline.share_extraction()
    above = [_plan(df).split("InMemoryRelation")[0] for df in (pipeline.changes, pipeline.changes_of(PORT_CALLS))]
    assert not any("zip_with" in plan for plan in above)
    assert pipeline.rejects().count() == 4  # both messages, in both passes
    pipeline.release()


def test_values_are_not_searched_for_by_column(spark, folder):
    pipeline = Pipeline.from_dir(spark, folder).port_call_pipeline()
    plan = _plan(pipeline.accepted_changes(PORT_CALLS)).split("Initial Plan")[0]
    assert plan.count("array_position(") <= 1  # the key
    pipeline.release()
