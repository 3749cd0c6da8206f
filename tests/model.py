"""A plain sequential model of the rule semantics, for comparison.

It reads rule documents with ``json`` and messages with ``duckdb`` and applies
every change one after another to a Python list of rows, exactly as the rule
description reads.  Slow and single-threaded on purpose: it is the yardstick.
"""

from __future__ import annotations

import json
import re

import duckdb

INT = re.compile(r"[+-]?[0-9]+")


def records(text: str) -> list[str]:
    t = re.sub("'+$", "", text)
    return [] if t == "" else t.split("'")


def fields(rec: str) -> list[str]:
    return re.sub(":+$", "", rec).split(":")[1:]


def norm(v, typ):
    if v is None or v == "":
        return None
    if typ == "int":
        if INT.fullmatch(v):
            i = int(v)
            return i if -(2**31) <= i < 2**31 else None
        return None
    return v


def load_rules(sf: str) -> dict:
    rules = {}
    for (body,) in duckdb.execute(f"select body from '{sf}/rule_files.parquet'").fetchall():
        d = json.loads(body)
        rules[d["msg_type"]] = d
    return rules


def load_messages(sf: str, before=None) -> list[tuple]:
    where = "" if before is None else f"where received_at < TIMESTAMPTZ '{before}'"
    return duckdb.execute(
        f"select msg_seq, any_value(raw) from '{sf}/edi_messages.parquet' {where} group by msg_seq order by msg_seq"
    ).fetchall()


def changes(rules: dict, msgs, types=("FTVD7D", "VDL24H")) -> list[dict]:
    out = []
    for seq, raw in msgs:
        if raw is None:
            continue
        text = raw.replace("\r", "").replace("\n", "")
        if len(text) < 9:
            continue
        t = text[3:9]
        if t not in types or t not in rules:
            continue
        rs = rules[t]
        recs = records(text)
        for p in rs["passes"]:
            flds = [f for r in recs if r[:2] in p["records"] for f in fields(r)]
            if len(flds) != p["width"]:
                continue
            cells = [flds[i] if i < p["width"] else text.replace("'", "''") for i in p["cells"]]
            if p["factors"]:
                kt = "".join(cells[i] for i in p["factors"])
                if not INT.fullmatch(kt) or not (-(2**31) <= int(kt) < 2**31):
                    continue
                fired = [c for c in p["cases"] if c.get("value") == int(kt)]
            else:
                fired = list(p["cases"])
            for c in fired:
                cols = rs["targets"][c["target"]]["columns"]
                vals = {}
                for col, src in c["set"].items():
                    if isinstance(src, int):
                        v = cells[src]
                    elif "lit" in src:
                        v = str(src["lit"])
                    else:
                        v = text
                    vals[col] = norm(v, cols[col]["type"])
                failed = [
                    col
                    for col in cols
                    if col in vals
                    and (
                        (cols[col]["not_null"] and vals[col] is None)
                        or (
                            cols[col].get("max_bytes") is not None
                            and vals[col] is not None
                            and len(str(vals[col]).encode()) > cols[col]["max_bytes"]
                        )
                    )
                ]
                match = {}
                for col, src in c.get("match", {}).items():
                    match[col] = norm(cells[src], "string") if isinstance(src, int) else norm(str(src["lit"]), cols[col]["type"])
                out.append(
                    dict(msg_seq=seq, msg_type=t, pass_no=p["pass_no"], case_no=c["case_no"], target=c["target"],
                         action=c["action"], vals=vals, match=match, failed=failed, text=text)
                )
    out.sort(key=lambda r: (r["msg_seq"], r["pass_no"], r["case_no"]))
    return out


COLS = ["vslid", "vslname", "vslnamecn", "expvoy", "impvoy", "berpln", "unberpln", "port", "berthcode",
        "beract", "unberact", "flag", "canceled"]


def apply(chs, base=None, actions=("insert", "update")):
    """Apply port_calls changes in order; returns rows and per-update match counts."""
    rows = [dict(r) for r in (base or [])]
    nid = max([r["id"] for r in rows], default=0) + 1
    report = []
    for ch in chs:
        if ch["target"] != "port_calls" or ch["failed"] or ch["action"] not in actions:
            continue
        if ch["action"] == "insert":
            r = {c: None for c in COLS}
            r.update(ch["vals"])
            r["id"] = nid
            nid += 1
            rows.append(r)
        else:
            m = 0
            for r in rows:
                if all(v is not None and r[k] == v for k, v in ch["match"].items()):
                    r.update(ch["vals"])
                    m += 1
            report.append((ch["msg_seq"], ch["msg_type"], ch["case_no"], m))
    return rows, report


def as_tuples(rows) -> list[tuple]:
    return sorted(tuple([r["id"]] + [r[c] for c in COLS]) for r in rows)
