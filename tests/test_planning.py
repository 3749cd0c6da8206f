"""Planning reports compared with plain loops over the model's table."""

from __future__ import annotations

import datetime
import os
from collections import Counter, defaultdict

import model
import pytest

from quayflow.jobs import history, planning

SCALES = ["sf0.001", "odd"]


def day(text):
    try:
        return datetime.datetime.strptime(text or "", "%Y%m%d").date() if len(text or "") == 8 else None
    except ValueError:
        return None


def table(sf):
    return model.apply(model.changes(model.load_rules(sf), model.load_messages(sf)))[0]


@pytest.mark.parametrize("scale", SCALES)
def test_berths_in_use(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    calls, berths = Counter(), defaultdict(set)
    for r in table(sf):
        first, last = day(r["berpln"]), day(r["unberpln"])
        if str(r["canceled"]) == "9" and r["berthcode"] and first and last and first <= last:
            for n in range((last - first).days + 1):
                calls[first + datetime.timedelta(n)] += 1
                berths[first + datetime.timedelta(n)].add((r["port"], r["berthcode"]))
    assert sorted(map(tuple, planning.berth_occupancy(spark, sf).collect())) == sorted((d, len(berths[d]), n) for d, n in calls.items())


def test_stays_at_one_berth_count_once(spark):
    rows = [("P", "1", 9, "20260101", "20260103"), ("P", "1", 9, "20260103", "20260104"), (None, "1", 9, "20260103", "20260103"), ("P", "2", 3, "20260101", "20260101"), ("P", "1", 9, "20260110", "20260110")]
    calls = spark.createDataFrame(rows, "port string, berthcode string, canceled int, berpln string, unberpln string")
    found = {r["day"].day: (r["berths"], r["calls"]) for r in planning.days_in_use(planning.berth_stays(calls)).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (1, 1), 10: (1, 1)}


@pytest.mark.parametrize("scale", SCALES)
def test_voyages_on_both_sides(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    lists, calls = Counter(), Counter()
    for _, raw in model.load_messages(sf):
        text = (raw or "").replace("\r", "").replace("\n", "")
        if text[3:9] in planning.LISTS:
            body = next((model.fields(r) for r in model.records(text) if r[:2] == "10"), [])
            if len(body) > 3 and body[0] and body[3]:
                lists[planning.LISTS[text[3:9]], body[0], body[3]] += 1
    for r in table(sf):
        for direction, column in (("export", "expvoy"), ("import", "impvoy")):
            if str(r["canceled"]) == "9" and r[column]:
                calls[direction, r["vslname"], r[column]] += 1
    wanted = [(*k, lists[k], calls[k], "matched" if lists[k] and calls[k] else "list_only" if lists[k] else "calls_only") for k in lists.keys() | calls.keys()]
    assert sorted(map(tuple, planning.voyage_reconciliation(spark, sf).collect())) == sorted(wanted)


@pytest.mark.parametrize("scale", SCALES)
def test_slips_of_forecasts(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    rules, rows, slips = model.load_rules(sf), [], defaultdict(list)
    keys = {(t, p["pass_no"], c["case_no"]): c.get("value") for t, d in rules.items() for p in d["passes"] for c in p["cases"]}
    for c in model.changes(rules, model.load_messages(sf)):
        if c["target"] != "port_calls" or c["failed"]:
            continue
        kind = c["msg_type"], keys[c["msg_type"], c["pass_no"], c["case_no"]]
        if c["action"] == "insert":
            rows.append({k: None for k in model.COLS} | c["vals"] | {"first": c["vals"]["berpln"] if kind == ("FTVD7D", 91) else None, "confirmed": False})
            continue
        for r in rows:
            if all(v is not None and r[k] == v for k, v in c["match"].items()):
                r.update(c["vals"])
                r["confirmed"] |= kind == ("VDL24H", 91)
    for r in rows:
        if str(r["canceled"]) == "9" and r["confirmed"] and day(r["first"]) and day(r["berpln"]):
            slips[r["port"]].append((day(r["berpln"]) - day(r["first"])).days)
    wanted = [(p, len(s), sum(x < 0 for x in s), sum(x == 0 for x in s), sum(x > 0 for x in s), pytest.approx(sum(s) / len(s))) for p, s in slips.items()]
    found = [tuple(r) for r in history.forecast_accuracy(spark, sf).collect()]
    assert sorted(found, key=lambda r: str(r[0])) == sorted(wanted, key=lambda r: str(r[0]))
