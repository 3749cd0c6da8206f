"""Plan shape: extraction stays in the JVM and reads only what it needs."""

from __future__ import annotations

import re

from quayflow.jobs import port_calls as pc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_has_no_python_and_prunes_columns(spark, sf0001):
    pl = pc.port_call_pipeline(spark, sf0001)
    plan = _plan(pl.changes)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", pl.changes._jdf.queryExecution().toString())
    scans = [s for s in schemas if "msg_seq" in s]
    assert scans and all(s == "struct<msg_seq:bigint,raw:string>" for s in scans)


def test_type_filter_runs_before_the_dedup_shuffle(spark, sf0001):
    pl = pc.port_call_pipeline(spark, sf0001)
    plan = pl.passes._jdf.queryExecution().executedPlan().toString()
    # the exchange for de-duplication sits above the filter on the message type
    exchange = plan.find("Exchange hashpartitioning(msg_seq")
    type_filter = plan.find("FTVD7D", exchange)
    assert exchange >= 0 and type_filter > exchange


def test_broadcast_only_the_case_table(spark, sf0001):
    pl = pc.port_call_pipeline(spark, sf0001)
    plan = _plan(pl.changes)
    assert plan.count("BroadcastExchange") == 1


def test_rows_meet_only_the_cases_they_fire(spark, sf0001):
    """The case value is a join key, not a condition checked for all cases of a pass."""
    plan = _plan(pc.port_call_pipeline(spark, sf0001).changes)
    assert re.search(r"BroadcastHashJoin \[[^\]]*dispatch_key", plan)


def test_refusals_cut_messages_once(spark, sf0001):
    """One scan for refused passes and changes, one for texts too short to have a type."""
    plan = _plan(pc.port_call_pipeline(spark, sf0001).rejects())
    assert plan.count("FileScan parquet") == 2
    # copies are dropped after the refusals are found
    assert plan.index("Aggregate") < plan.index("BroadcastHashJoin")
    assert "Aggregate" not in plan[plan.index("BroadcastHashJoin"):]
