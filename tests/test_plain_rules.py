"""Statement logs of plain rule files, compared with a sequential reading of the same files."""

import json

from model import INT, fields, load_messages, load_rules, records
from quayflow.plans.pipeline import table_path
from quayflow.plans.plain_rules import log_statements
from quayflow.sources.broker import EDI_MESSAGES_SCHEMA, read_broker_table


def expected_log(rules, messages):
    widths, out = {}, []
    for seq, raw in messages:
        text = (raw or "").replace("\r", "").replace("\n", "")
        kind = text[3:9]
        if len(text) < 9 or kind not in rules:
            continue
        for number, p in enumerate(rules[kind], 1):
            row = [f for r in records(text) if r[:2] in p["records"] for f in fields(r)]
            width = widths.setdefault((kind, number), len(row))
            if len(row) != width or any(i > width for i in p["cells"]):
                continue
            cells = [(row + [text.replace("'", "''")])[i] for i in p["cells"]]
            key = "".join(cells[i] for i in p["factors"])
            if p["factors"] and not INT.fullmatch(key):
                continue
            for case_no, case in enumerate(p["cases"], 1):
                if not p["factors"] or case["value"] == int(key):
                    pieces = case["sql"].split("%s")
                    filled = [a + b for a, b in zip(pieces, [cells[i] for i in case["vs"]] + [""])]
                    out.append((seq, kind, number, case_no, "".join(filled)))
    return sorted(out)


def write_rules(folder, rules):
    folder.mkdir()
    for kind, passes in rules.items():
        (folder / f"c{kind}.json").write_text(json.dumps(passes, indent=1))
    (folder / "notes.txt").write_text("no rules")


def test_log_of_all_messages(spark, sf0001, tmp_path):
    keys, case_keys = ("records", "cells", "factors"), ("value", "sql", "vs")
    rules = {
        kind: [{k: p.get(k, []) for k in keys} | {"cases": [{k: c[k] for k in case_keys if k in c} for c in p["cases"]]} for p in doc["passes"]]
        for kind, doc in load_rules(sf0001).items()
    }
    write_rules(tmp_path / "rules", rules)
    log = log_statements(read_broker_table(spark, table_path(sf0001, "edi_messages")), str(tmp_path / "rules"), str(tmp_path / "out"))
    found = sorted(tuple(r) for r in log.collect())
    assert found == expected_log(rules, load_messages(sf0001)) and found


def test_widths_keys_and_missing_cells(spark, tmp_path):
    # Made-up messages and rules.
    texts = [
        "00:TYPE01:7:a%s'10:x'",  # sets the widths
        "00:TYPE01:+7:b''10:y'",
        "00:TYPE01:7:c:more'10:z'",  # another width
        "00:TYPE01:9x:d'10:x'",  # no integer
        "00:TYPE01:8:e'10:x'",  # no case
        "00:TYPE02:7:f'10:x'",  # no rules
        None,
        "",
    ]
    keyed = {"records": ["00"], "cells": [1, 2, 3], "factors": [0], "cases": [
        {"value": 7, "sql": "set '%s' where %s", "vs": [1, 2]}, {"value": 7, "sql": "again", "vs": []}, {"value": 1, "sql": "never", "vs": []}]}
    rules = {"TYPE01": [keyed, {"records": ["10"], "cells": [0], "factors": [], "cases": [{"sql": "note %s", "vs": [0]}]},
                        {"records": ["10"], "cells": [2], "factors": [], "cases": [{"sql": "beyond", "vs": []}]}]}
    write_rules(tmp_path / "rules", rules)
    rows = [(i, "t", 0, i, None, text, None) for i, text in enumerate(texts)]
    broker = spark.createDataFrame(rows + rows[:2], EDI_MESSAGES_SCHEMA)
    found = sorted(tuple(r) for r in log_statements(broker, str(tmp_path / "rules"), str(tmp_path / "out")).collect())
    assert found == expected_log(rules, list(enumerate(texts)))
    assert (0, "TYPE01", 1, 1, "set 'a%s' where 00:TYPE01:7:a%s''10:x''") in found
    assert [r[0] for r in found if r[2] == 2] == [0, 1, 2, 3, 4] and not [r for r in found if r[2] == 3]


def test_empty_broker(spark, tmp_path):
    write_rules(tmp_path / "rules", {"TYPE01": []})
    broker = spark.createDataFrame([], EDI_MESSAGES_SCHEMA)
    assert log_statements(broker, str(tmp_path / "rules"), str(tmp_path / "out")).count() == 0
