"""The chunked ordered-change kernel against a plain sequential model.

Random change logs over a few keys (one of them hot) are cut into chunks at
random places; chunk-local results composed across chunks must equal applying
every change one by one.  This is the property the Spark operator relies on
when a range partitioner splits a hot key across tasks.
"""

from __future__ import annotations

import json
import os

import duckdb
import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from quayflow.operators.fold import _make_compose, apply_ordered_changes, compile_state_machine, run_chunks
from quayflow.plans.rules import build_rules, iter_cases, parse_rule_document

KEYS = ["HOT", "B", "C"]
VALUES = [None, "x", "y", "z"]
INT_VALUES = [1, 2, 3, 5, 9, 0, 7]


def _rules():
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bodies = duckdb.execute(f"select body from '{sf}/rule_files.parquet' order by file_name").fetchall()
    return build_rules([parse_rule_document(b) for (b,) in bodies])


RULES = _rules()
SM = compile_state_machine(RULES, "port_calls")
CASES = {(t, p.pass_no, c.case_no): c for t, p, c in iter_cases(RULES)}
COLS = SM.target.column_names


def change_strategy():
    insert = st.fixed_dictionaries(
        {
            "kind": st.just("insert"),
            "key": st.sampled_from(KEYS),
            "flag": st.sampled_from(INT_VALUES),
            "canceled": st.sampled_from(INT_VALUES),
            "vals": st.fixed_dictionaries({c: st.sampled_from(VALUES) for c in SM.tracked}),
        }
    )
    update = st.fixed_dictionaries(
        {
            "kind": st.just("update"),
            "key": st.sampled_from(KEYS + [None]),
            "upd": st.integers(0, len(SM.cases) - 1),
            "vals": st.fixed_dictionaries({c: st.sampled_from(VALUES) for c in SM.tracked}),
        }
    )
    return st.one_of(insert, update)


def sequential(log, base):
    rows = [dict(r) for r in base]
    matched = []
    for ch in log:
        if ch["kind"] == "insert":
            r = {c: None for c in COLS}
            r.update(vslname=ch["key"], flag=ch["flag"], canceled=ch["canceled"], **ch["vals"])
            rows.append(r)
        else:
            case = CASES[SM.cases[ch["upd"]]]
            guards = {g: int(src.literal) for g, src in case.match.items() if g != "vslname"}
            sets = {c: (int(s.literal) if c in SM.guard_cols else ch["vals"].get(c)) for c, s in case.set.items()}
            m = 0
            for r in rows:
                if ch["key"] is not None and r["vslname"] == ch["key"] and all(r[g] == v for g, v in guards.items()):
                    r.update(sets)
                    m += 1
            matched.append(m)
    return rows, matched


def state_of(flag, canceled):
    comps = []
    for g, v in (("flag", flag), ("canceled", canceled)):
        lits = SM.literals[g]
        comps.append(lits.index(str(v)) if str(v) in lits else len(lits))
    return SM.encode(tuple(comps))


def decode_guard(g, state, original):
    comp = SM.decode(state)[SM.guard_cols.index(g)]
    lits = SM.literals[g]
    return int(lits[comp]) if comp < len(lits) else original


def chunked(log, base, cuts):
    """Sort by key (stable, so change order stays), cut into chunks, run each
    chunk alone, compose per key, then finish rows as the Spark plan does."""
    order = sorted(range(len(log)), key=lambda i: ((log[i]["key"] is not None), log[i]["key"] or "", i))
    srt = [log[i] for i in order]
    bounds = sorted({0, len(srt), *[c for c in cuts if 0 < c < len(srt)]})
    summaries, ins_out, upd_out = [], {}, {}
    for ci, (a, b) in enumerate(zip(bounds, bounds[1:])):
        part = srt[a:b]
        keys = pd.Series([c["key"] for c in part], dtype=object)
        is_ins = np.array([c["kind"] == "insert" for c in part])
        upd = np.array([c.get("upd", -1) if c["kind"] == "update" else -1 for c in part])
        s0 = np.array([state_of(c["flag"], c["canceled"]) if c["kind"] == "insert" else 0 for c in part])
        values = [np.array([c["vals"].get(t) for c in part], dtype=object) for t in SM.tracked]
        r = run_chunks(keys, is_ins, upd, s0, values, SM)
        for g, start in enumerate(r.starts):
            summaries.append(
                dict(key=part[start]["key"], chunk=ci, s_end=r.seg_end_state[g], s_has=r.seg_has[g].ravel(),
                     s_val=list(r.seg_val[g].ravel()), s_cnt=r.seg_ins_count[g])
            )
        for j, row in enumerate(r.ins_rows):
            ins_out[id(part[row])] = (ci, r.ins_end[j], r.ins_has[j], r.ins_val[j])
        for j, row in enumerate(r.upd_rows):
            upd_out[id(part[row])] = (ci, r.upd_hits[j], r.upd_matched[j])
    summ = pd.DataFrame(summaries, columns=["key", "chunk", "s_end", "s_has", "s_val", "s_cnt"])
    base_cnt = {}
    for row in base:
        s = state_of(row["flag"], row["canceled"])
        base_cnt.setdefault(row["vslname"], np.zeros(SM.n_states, np.int64))[s] += 1
    composed = {}
    compose = _make_compose(SM)
    for key, grp in summ.groupby(summ["key"].fillna("\0"), sort=False):
        g = grp.copy()
        k = g["key"].iloc[0]
        g["base_cnt"] = [base_cnt.get(k)] * len(g)
        out = compose(g)
        for _, o in out.iterrows():
            composed[(k, o["chunk"])] = o
    S, C = SM.n_states, len(SM.tracked)

    def finish(row, e, has, val, suf):
        state = suf["suf_end"][e] if suf is not None else e
        out = dict(row)
        for k, c in enumerate(SM.tracked):
            if suf is not None and suf["suf_has"][e * C + k]:
                out[c] = suf["suf_val"][e * C + k]
            elif has[k]:
                out[c] = val[k]
        for g in SM.guard_cols:
            out[g] = decode_guard(g, state, row[g])
        return out

    rows = []
    for row in base:
        e = state_of(row["flag"], row["canceled"])
        rows.append(finish(row, e, [False] * C, [None] * C, composed.get((row["vslname"], -1))))
    matched = []
    for ch in log:
        if ch["kind"] == "insert":
            ci, e, has, val = ins_out[id(ch)]
            own = {c: None for c in COLS}
            own.update(vslname=ch["key"], flag=ch["flag"], canceled=ch["canceled"], **ch["vals"])
            rows.append(finish(own, e, has, val, composed.get((ch["key"], ci))))
        elif ch["key"] is None:
            matched.append(0)
        else:
            ci, hits, m_in = upd_out[id(ch)]
            cnt = composed[(ch["key"], ci)]["cnt_in"]
            extra = sum(int(cnt[s]) for s in range(S) if (int(hits[s // 64]) >> s % 64) & 1) if cnt is not None else 0
            matched.append(int(m_in) + extra)
    return rows, matched


def _rows(rows):
    return sorted(tuple(str(r[c]) for c in COLS) for r in rows)


@settings(max_examples=300, deadline=None)
@given(
    log=st.lists(change_strategy(), min_size=0, max_size=40),
    base=st.lists(
        st.fixed_dictionaries(
            {"vslname": st.sampled_from(KEYS), "flag": st.sampled_from(INT_VALUES), "canceled": st.sampled_from(INT_VALUES)}
        ),
        max_size=5,
    ),
    cuts=st.lists(st.integers(0, 40), max_size=6),
)
def test_chunked_equals_sequential(log, base, cuts):
    base_rows = []
    for b in base:
        r = {c: None for c in COLS}
        r.update(b, expvoy="old")
        base_rows.append(r)
    want_rows, want_matched = sequential(log, base_rows)
    got_rows, got_matched = chunked(log, base_rows, cuts)
    assert _rows(got_rows) == _rows(want_rows)
    assert got_matched == want_matched


def test_state_machine_of_port_calls():
    assert SM.guard_cols == ["flag", "canceled"]
    assert set(SM.tracked) == {"expvoy", "impvoy", "berpln", "unberpln", "berthcode"}
    assert SM.n_states == 16


def test_updates_count_their_rows_with_more_than_64_guard_states(spark):
    """A made-up target whose ``stage`` runs through 130 numbered values."""
    stages = 130
    columns = {"name": {"type": "string", "max_bytes": 9, "not_null": True}, "stage": {"type": "int", "not_null": True}}
    cases = [
        {"case_no": i, "target": "calls", "action": "update", "value": i, "sql": "", "vs": [],
         "set": {"stage": {"lit": str((i + 1) % stages)}}, "match": {"name": 1, "stage": {"lit": str(i)}}}
        for i in range(stages)
    ]
    body = {
        "msg_type": "STAGES", "targets": {"calls": {"key": "name", "id": "id", "columns": columns}},
        "passes": [{"pass_no": 1, "records": ["00"], "width": 2, "cells": [0, 1], "names": ["stage", "name"],
                    "factors": [0], "cases": cases}],
    }
    sm = compile_state_machine(build_rules([parse_rule_document(json.dumps(body))]), "calls")
    assert sm.n_states == stages + 1
    base = spark.createDataFrame([(1, "A", 3), (2, "A", 63), (3, "A", 64), (4, "A", 127), (5, "A", 127), (6, "B", 127)], "id long, name string, stage int")
    case_index = {case: i for i, (_, _, case) in enumerate(sm.cases)}
    steps = [3, 63, 64, 127, 128, 5]
    log = [("A", seq, 1, case, False, case_index[case], None, None, None, None) for seq, case in enumerate(steps)]
    changes = spark.createDataFrame(
        log, "key string, msg_seq long, pass_no int, case_no int, is_insert boolean, upd int, s0 int, id long, name string, stage string"
    )
    done = apply_ordered_changes(changes, sm, base, n_partitions=3)
    assert [r.rows_matched for r in done.updates.orderBy("msg_seq").collect()] == [1, 1, 2, 2, 2, 0]
    assert {r.id: int(r.stage) for r in done.existing.collect()} == {1: 4, 2: 65, 3: 65, 4: 129, 5: 129, 6: 127}
