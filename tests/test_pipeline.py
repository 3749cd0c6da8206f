"""End-to-end port-call runs on Spark against the sequential model."""

from __future__ import annotations

import datetime
import os

import model
import pytest

from quayflow.jobs.port_calls import PORT_CALL_COLUMNS, read_base
from quayflow.plans.pipeline import Pipeline
from quayflow.plans.rules import load_rules
from quayflow.sources.broker import EDI_MESSAGES_SCHEMA


def _collect(df):
    return sorted(tuple(r[c] for c in PORT_CALL_COLUMNS) for r in df.collect())


def _model_rows(sf, base=None, actions=("insert", "update")):
    rows, report = model.apply(model.changes(model.load_rules(sf), model.load_messages(sf)), base, actions)
    return model.as_tuples(rows), report


def _base_rows(sf):
    import duckdb

    cols = ["id"] + model.COLS
    return [dict(zip(cols, r)) for r in duckdb.execute(f"select {', '.join(cols)} from '{sf}/port_calls_base.parquet'").fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_port_calls_match_model(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    got = _collect(Pipeline.from_dir(spark, sf).port_call_pipeline().port_calls())
    want, _ = _model_rows(sf)
    assert got == want


def test_hot_key_split_across_many_chunks(spark, sf0001):
    """Many range partitions cut the hot vessel into many chunks; same result."""
    pl = Pipeline.from_dir(spark, sf0001).port_call_pipeline()
    pl.fold_partitions = 23
    want, _ = _model_rows(sf0001)
    assert _collect(pl.port_calls()) == want


def test_incremental_on_base(spark, sf0001):
    pl = Pipeline.from_dir(spark, sf0001).port_call_pipeline()
    got = _collect(pl.port_calls(base=read_base(spark, sf0001)))
    want, _ = _model_rows(sf0001, _base_rows(sf0001))
    assert got == want


def test_updates_only_on_base(spark, sf0001):
    pl = Pipeline.from_dir(spark, sf0001).port_call_pipeline()
    got = _collect(pl.port_calls(base=read_base(spark, sf0001), actions=("update",)))
    want, _ = _model_rows(sf0001, _base_rows(sf0001), actions=("update",))
    assert got == want


def test_rows_matched_per_update(spark, sf0001):
    pl = Pipeline.from_dir(spark, sf0001).port_call_pipeline()
    res = pl.fold()
    got = sorted((r.msg_seq, r.msg_type, r.case_no, r.rows_matched) for r in res.updates.collect())
    _, want = _model_rows(sf0001)
    assert got == sorted(want)


def test_as_of_cut(spark, sf0001):
    from quayflow.jobs.port_calls import port_calls_as_of

    cut = datetime.datetime(2026, 2, 15, tzinfo=datetime.timezone.utc)
    got = _collect(port_calls_as_of(spark, sf0001, cut))
    chs = model.changes(model.load_rules(sf0001), model.load_messages(sf0001, "2026-02-15 00:00:00+00"))
    rows, _ = model.apply(chs)
    assert got == model.as_tuples(rows)


def test_archive_ids_follow_msg_seq(spark, sf0001):
    pl = Pipeline.from_dir(spark, sf0001).port_call_pipeline()
    rows = pl.archive().orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    assert [r.msg_seq for r in rows] == sorted(r.msg_seq for r in rows)
    chs = model.changes(model.load_rules(sf0001), model.load_messages(sf0001))
    want = [(c["msg_seq"], c["vals"]["vslname"], c["vals"]["content"]) for c in chs if c["target"] == "message_archive" and not c["failed"]]
    assert [(r.msg_seq, r.vslname, r.content) for r in rows] == want


# Messages below are made up for the test, following the two layouts the rules read.
def _ftvd7d(n, function, movement, u="7"):
    return (
        f"00:FTVD7D:REF{n}:{function}:SND:RCV:202601010000:CLERK'10:DCL{n}:B{u}:船{u}:VESSEL {u}:V{n}:1:{movement}"
        f":AAAAA:PLACE::LAND:A{n}:B{n}:P{n}::N::IMO{u}'30:0:0:0:0:0'99:4'"
    )


def _vdl24h(n, function, movement, u="7"):
    return (
        f"00:VDL24H:REF{n}:{function}:SND:RCV:202601010000:CLERK'10:DCL{n}:B{u}:X:船{u}:VESSEL {u}:V{n}:::{movement}"
        f":::::A{n}:B{n}:T{n}:P{n}:::E'99:3'"
    )


def test_hand_worked_lifecycle(spark, sf0001):
    kinds = ["V92", "F91", "F31", "F91", "F92", "V51", "F91", "F91", "V91", "V93", "V92", "F91"]
    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    rows = []
    for n, k in enumerate(kinds, start=1):
        make = _ftvd7d if k[0] == "F" else _vdl24h
        rows.append((n, "t", 0, n, None, make(n, k[1], k[2]), t0 + datetime.timedelta(minutes=n)))
    broker = spark.createDataFrame(rows, EDI_MESSAGES_SCHEMA)
    pl = Pipeline(spark, broker, load_rules(spark, os.path.join(sf0001, "rule_files.parquet"))).port_call_pipeline()
    got = {
        r.id: (r.impvoy, r.expvoy, r.berpln, r.unberpln, r.port, r.berthcode, r.flag, r.canceled)
        for r in pl.port_calls().collect()
    }
    assert got == {
        1: ("V2", None, "A2", None, "P2", None, 2, 3),
        2: ("V4", "V5", "A4", "B5", "P4", None, 2, 5),
        3: ("V9", None, "A9", "A10", "P7", "T9", 3, 9),
        4: ("V9", None, "A9", "A10", "P8", "T9", 3, 9),
        5: ("V10", None, "B10", None, None, None, 3, 9),
        6: ("V12", None, "A12", None, "P12", None, 1, 9),
    }


def test_edge_cases_of_keys_and_limits(spark, sf0001):
    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    msgs = [
        _ftvd7d(1, "09", "1"),  # key 091 reads as 91
        _ftvd7d(2, "9C", "1"),  # not an integer: bad key
        _ftvd7d(3, "9", "7"),  # key 97: no rule
        _vdl24h(4, "9", "3", u="7").replace("B7:X", ":X"),  # shift with empty vessel id
        "00:AB",  # too short
        None,
    ]
    rows = [(n, "t", 0, n, None, m, t0) for n, m in enumerate(msgs, start=1)]
    broker = spark.createDataFrame(rows, EDI_MESSAGES_SCHEMA)
    pl = Pipeline(spark, broker, load_rules(spark, os.path.join(sf0001, "rule_files.parquet"))).port_call_pipeline()
    rej = sorted((r.msg_seq, r.pass_no, r.case_no, r.reason) for r in pl.rejects().collect())
    assert (2, 1, None, "bad_key") in rej
    assert (3, 1, None, "no_rule") in rej
    assert (4, 1, 4, "constraint") in rej
    assert (5, None, None, "too_short") in rej
    assert (6, None, None, "too_short") in rej
    pc = pl.port_calls().collect()
    assert [(r.id, r.flag, r.canceled, r.impvoy) for r in pc] == [(1, 3, 9, "V1")]
    assert pc[0].unberpln == "A4"


def test_hot_key_many_chunks_larger_scale(spark, data_root):
    """At sf0.01 the hot vessel holds about a tenth of the messages; 64 range
    partitions cut it into many chunks, composed per vessel."""
    sf = os.path.join(data_root, "sf0.01")
    pl = Pipeline.from_dir(spark, sf).port_call_pipeline()
    pl.fold_partitions = 64
    res = pl.fold()
    want, report = _model_rows(sf)
    assert _collect(pl.port_calls()) == want
    got = sorted((r.msg_seq, r.msg_type, r.case_no, r.rows_matched) for r in res.updates.collect())
    assert got == sorted(report)
