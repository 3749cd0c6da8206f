"""Jobs without a SQL statement, against brute-force Python over the same tables."""

from __future__ import annotations

import datetime
import os
import re

import duckdb
import model
import pytest

from quayflow.jobs import files as fl
from quayflow.jobs import messages as m
from quayflow.jobs import port_calls as pc

SCALES = ["sf0.001", "odd"]
TYPES = ("FTVD7D", "VDL24H")


def _texts(sf, types=TYPES):
    out = []
    for seq, raw in model.load_messages(sf):
        if raw is None:
            continue
        text = raw.replace("\r", "").replace("\n", "")
        if len(text) >= 9 and text[3:9] in types:
            out.append((seq, text[3:9], raw, text))
    return out


def _kept(text, tags=("00", "10")):
    return [r for r in model.records(text) if r[:2] in tags]


def _rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_tokenising_views(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    msgs = _texts(sf)
    want_select, want_fields, want_raw, want_per = [], [], [], []
    for seq, _t, _raw, text in msgs:
        recs = model.records(text)
        kept = [(i, r) for i, r in enumerate(recs) if r[:2] in ("00", "10")]
        for sel, (i, r) in enumerate(kept):
            want_select.append((seq, sel, i, r))
            for f, v in enumerate(model.fields(r)):
                want_fields.append((seq, sel, f, v))
        row = [f for _, r in kept for f in model.fields(r)] + [text.replace("'", "''")]
        want_raw.append((seq, tuple(row), len(row)))
        per = [x for _, r in kept for x in model.fields(r) + [text]]
        want_per.append((seq, tuple(per), len(per)))
    assert _rows(m.select_records(spark, sf)) == sorted(want_select)
    assert _rows(m.split_fields(spark, sf)) == sorted(want_fields)
    assert _rows(m.append_raw(spark, sf)) == sorted(want_raw)
    assert _rows(m.append_raw_per_record(spark, sf)) == sorted(want_per)


@pytest.mark.parametrize("scale", SCALES)
def test_explode_record_loop(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    want = []
    for seq, _t, _raw, text in _texts(sf, ("EXPVSL",)):
        recs = model.records(text)
        parent = next((model.fields(r) for r in recs if r[:2] == "10"), None)
        loops = [r for r in recs if r[:2] == "11"]
        for n, r in enumerate(loops):
            f = model.fields(r)
            want.append((seq, n, f[0] if f else None, f[1] if len(f) > 1 else None,
                         parent[0] if parent else None, parent[3] if parent and len(parent) > 3 else None))
    assert _rows(m.explode_record_loop(spark, sf)) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_messages(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    rules = model.load_rules(sf)
    want = []
    for seq, t, _raw, text in _texts(sf, tuple(rules)):
        recs = [r for r in text.split("'") if r.strip() != ""]
        header = bool(recs) and recs[0][:2] == "00" and (model.fields(recs[0]) or [None])[0] == t
        p = rules[t]["passes"][0]
        width = len([f for r in _kept(text, p["records"]) for f in model.fields(r)]) == p["width"]
        last = recs[-1] if recs else ""
        lf = model.fields(last) if recs else []
        trailer = bool(recs) and last[:2] == "99" and bool(lf) and bool(re.fullmatch(r"[+-]?[0-9]+", lf[0])) and int(lf[0]) == len(recs)
        failed = tuple(n for n, ok in (("header", header), ("width", width), ("trailer", trailer)) if not ok)
        want.append((seq, t, header, width, trailer, failed))
    assert _rows(m.validate_messages(spark, sf)) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_rule_views_match_model(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    chs = model.changes(model.load_rules(sf), model.load_messages(sf))
    assert sorted((r.msg_seq, r.pass_no, r.case_no) for r in m.bind_arguments(spark, sf).collect()) == sorted(
        (c["msg_seq"], c["pass_no"], c["case_no"]) for c in chs
    )
    got = {(r.msg_seq, r.pass_no, r.case_no): r.statement for r in m.render_statements(spark, sf).collect()}
    for c in chs:
        st = got[(c["msg_seq"], c["pass_no"], c["case_no"])]
        assert "%s" not in st
    bad = {(r.msg_seq, r.pass_no, r.case_no): r.column for r in pc.quarantine_failures(spark, sf).collect()}
    assert bad == {(c["msg_seq"], c["pass_no"], c["case_no"]): c["failed"][0] for c in chs if c["failed"]}


def test_port_call_summaries(spark, sf0001):
    rows, _ = model.apply(model.changes(model.load_rules(sf0001), model.load_messages(sf0001)))
    live_open = [r for r in rows if r["flag"] == 1 and r["canceled"] == 9]
    want = {}
    for r in live_open:
        n, v = want.get(r["port"], (0, set()))
        want[r["port"]] = (n + 1, v | {r["vslname"]})
    got = {r.port: (r.open_calls, r.vessels) for r in pc.open_calls_by_port(spark, sf0001).collect()}
    assert got == {k: (n, len(v)) for k, (n, v) in want.items()}

    def day(s):
        if s is None or not re.fullmatch(r"[0-9]{8}", s):
            return None
        try:
            return datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        except ValueError:
            return None

    stays = sorted(
        (r["id"], r["vslname"], r["port"], (day(r["unberpln"]) - day(r["berpln"])).days)
        for r in rows
        if day(r["berpln"]) and day(r["unberpln"])
    )
    assert _rows(pc.call_stay_days(spark, sf0001)) == stays


def test_gbk_sources(spark, sf0001):
    listing = duckdb.execute(f"select path, content from '{sf0001}/message_files.parquet'").fetchall()
    want = []
    for path, content in listing:
        try:
            text = bytes(content).decode("gbk")
        except UnicodeDecodeError:
            text = None
        want.append((path, text, text is not None, None if text is None else len(text)))
    assert _rows(fl.source_gbk_files(spark, sf0001)) == sorted(want)
    inbox = sorted((p.rsplit("/", 1)[1], t) for p, t, _ok, _n in want if p.rsplit("/", 1)[0] == "/edi/inbox")
    got = _rows(fl.source_message_files(spark, sf0001))
    assert [(r[1], r[2]) for r in got] == [(n, None if t is None else t.replace("\r", "").replace("\n", "")) for n, t in inbox]
    assert [r[0] for r in got] == list(range(1, len(inbox) + 1))


def test_group_by_type_round_trip(spark, sf0001):
    got = m.group_by_type(spark, sf0001)
    want = [(s, t, raw) for s, t, raw, _ in _texts(sf0001, tuple({x[1] for x in _all_types(sf0001)}))]
    assert _rows(got) == sorted(want)


def _all_types(sf):
    out = []
    for seq, raw in model.load_messages(sf):
        if raw is not None:
            text = raw.replace("\r", "").replace("\n", "")
            if len(text) >= 9:
                out.append((seq, text[3:9]))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_custom_message_type(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    rules = model.load_rules(sf)
    chs = [c for c in model.changes(rules, model.load_messages(sf), types=("EXPVSL",)) if not c["failed"]]
    cols = ["vslname", "call_sign", "imo", "expvoy", "carrier", "etd"]
    want = [(i + 1, c["msg_seq"], *[c["vals"].get(k) for k in cols]) for i, c in enumerate(chs)]
    assert _rows(m.custom_message_type(spark, sf)) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_top_vessels(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    rules = model.load_rules(sf)
    counts = {}
    for seq, t, _raw, text in _texts(sf):
        p = rules[t]["passes"][0]
        q = [f for r in _kept(text, p["records"]) for f in model.fields(r)]
        if len(q) != p["width"]:
            continue
        name = q[p["cells"][p["names"].index("name")]]
        if name != "":
            counts[name] = counts.get(name, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert _rows(pc.top_vessels_by_messages(spark, sf)) == [(i + 1, n, c) for i, (n, c) in enumerate(top)]


def test_update_reports_keep_the_name_cell(spark, sf0001):
    rows = pc.forecast_departure(spark, sf0001).collect()
    assert all(r.vslname is not None for r in rows)


def test_port_call_changes(spark, sf0001):
    chs = model.changes(model.load_rules(sf0001), model.load_messages(sf0001))
    rows, report = model.apply(chs)
    got = pc.port_call_changes(spark, sf0001).collect()
    assert sorted((r.msg_seq, r.msg_type, r.case_no, r.rows_matched) for r in got if r.action == "update") == sorted(report)
    ids = sorted(r.id for r in got if r.action == "insert")
    assert ids == list(range(1, len(rows) + 1))
