"""Versions and replays compared with the sequential model."""

from __future__ import annotations

import os

import duckdb
import model
import pytest

from quayflow.jobs import history
from quayflow.jobs.port_calls import port_call_pipeline

SCALES = ["sf0.001", "odd"]


def versions(sf):
    """Every version by applying one message after another."""
    received = dict(duckdb.execute(f"select msg_seq, any_value(epoch_us(received_at)) from '{sf}/edi_messages.parquet' group by 1").fetchall())
    rows, found = [], {}
    for change in model.changes(model.load_rules(sf), model.load_messages(sf)):
        if change["target"] != "port_calls" or change["failed"]:
            continue
        seq = change["msg_seq"]
        if change["action"] == "insert":
            rows.append({c: None for c in model.COLS} | change["vals"] | {"id": len(rows) + 1})
            touched = rows[-1:]
        else:
            touched = [r for r in rows if all(v is not None and r[k] == v for k, v in change["match"].items())]
            for r in touched:
                r.update(change["vals"])
        for r in touched:
            states = found.setdefault(r["id"], [])
            if states and states[-1][0] == seq:
                states.pop()
            values = tuple(r[c] for c in model.COLS)
            if not states or states[-1][1] != values:
                states.append((seq, values))
    return [
        (i, n + 1, seq, received[seq], received[states[n + 1][0]] if n + 1 < len(states) else None, *values)
        for i, states in found.items()
        for n, (seq, values) in enumerate(states)
    ]


def as_rows(df):
    return sorted((tuple(r) for r in df.selectExpr("id", "version", "msg_seq", "unix_micros(valid_from)", "unix_micros(valid_to)", *model.COLS).collect()), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_history_equals_model(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    assert as_rows(history.port_call_history(spark, sf)) == sorted(versions(sf), key=str)


def test_history_of_vessels_cut_into_chunks(spark, sf0001):
    pipeline = port_call_pipeline(spark, sf0001)
    pipeline.fold_partitions = 60
    assert as_rows(pipeline.versions()) == sorted(versions(sf0001), key=str)


def model_changes(sf):
    return [c for c in model.changes(model.load_rules(sf), model.load_messages(sf)) if c["target"] == "port_calls" and not c["failed"]]


@pytest.mark.parametrize("scale", SCALES)
def test_rule_change_equals_two_replays(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    changes, rules = model_changes(sf), model.load_rules(sf)
    voids = {(p["pass_no"], c["case_no"]) for p in rules["VDL24H"]["passes"] for c in p["cases"] if c.get("value") in (51, 52)}
    now, _ = model.apply(changes)
    changed, _ = model.apply([c for c in changes if c["msg_type"] != "VDL24H" or (c["pass_no"], c["case_no"]) not in voids])
    text = lambda v: None if v is None else str(v)
    wanted = [(a["id"], c, a["vslname"], text(a[c]), text(b[c])) for a, b in zip(now, changed) for c in model.COLS if a[c] != b[c]]
    assert sorted(map(tuple, history.rule_change_impact(spark, sf).collect())) == sorted(wanted) and (wanted or scale == "odd")
    assert history.rule_change_impact(spark, sf, dropped=()).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_lost_updates_equal_model(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    columns = ["id", *model.COLS]
    rows = [dict(zip(columns, r)) for r in duckdb.execute(f"select {', '.join(columns)} from '{sf}/port_calls_base.parquet'").fetchall()]
    alike = lambda name: "".join(c.lower() if "A" <= c <= "Z" else c for c in name.strip(" "))
    wanted = []
    for change in model_changes(sf):
        if change["action"] == "insert":
            rows.append({c: None for c in model.COLS} | change["vals"])
            continue
        name, guards = change["match"]["vslname"], {k: v for k, v in change["match"].items() if k != "vslname"}
        fitting = [r for r in rows if all(r[k] is not None and str(r[k]) == str(v) for k, v in guards.items())]
        hit = [r for r in fitting if name is not None and r["vslname"] == name]
        for r in hit:
            r.update(change["vals"])
        if not hit:
            near = sorted({r["vslname"] for r in fitting if alike(r["vslname"]) == alike(name)}) if name else []
            cause = "name_variant" if near else "no_matching_call" if any(r["vslname"] == name for r in rows) else "unknown_vessel"
            wanted.append((change["msg_seq"], change["pass_no"], change["case_no"], name, cause, near))
    found = [tuple(r) for r in history.lost_updates(spark, sf).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str) and wanted
