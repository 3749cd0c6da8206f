"""Extraction: from messages to pass rows, fired cases and change rows.

Everything here is a narrow, per-message projection over the messages table
plus one broadcast join with the (tiny) compiled case table, so it pipelines in
a single stage straight from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.text import INTEGER_PATTERN, split_records
from quayflow.plans.rules import Rules, case_table

def with_records(messages: DataFrame) -> DataFrame:
    """Add ``records``: the text cut at every record terminator (computed once)."""
    return messages.withColumn("records", split_records(F.col("text")))


def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tags(tags) -> str:
    return ", ".join(_q(t) for t in tags)


def sql_cut_records(text: str, tags) -> str:
    """SQL text of the records with one of the tags, each cut into its fields once.

    The first field is the tag.  Empty records at the end have no tag, so they need not
    be removed before."""
    fields = "slice(split(trim(TRAILING ':' FROM r), ':'), 2, 1000000000)"
    return (
        f"transform(filter(split({text}, '\\''), r -> substring(r, 1, 2) IN ({_tags(tags)})), "
        f"r -> named_struct('tag', substring(r, 1, 2), 'fields', {fields}))"
    )


def sql_flatten_fields(cut: str, tags, all_tags) -> str:
    """SQL text of ``functions.text.flatten_fields``, from records cut for ``all_tags``."""
    kept = cut if set(tags) == set(all_tags) else f"filter({cut}, c -> c.tag IN ({_tags(tags)}))"
    return f"flatten({kept}.fields)"


def _sql_case(branches: list[tuple[str, str]], default: str = "NULL") -> str:
    if not branches:
        return default
    return "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in branches) + f" ELSE {default} END"


def cut_messages(messages: DataFrame, rules: Rules, keep: list[str] | None = None) -> DataFrame:
    """Messages whose type has rules, with what each pass takes from them in ``passes``.

    The whole text is no part of it, so a message holds its text once however many
    passes want it.  Each kept record is cut once per message; the projections are
    written as SQL expressions so that a plan for any number of types and passes is
    built in a few calls.
    """
    msgs = messages.where(F.col("msg_type").isin(list(rules.by_type)))
    selections = sorted({p.records for rs in rules.by_type.values() for p in rs.passes})
    tags = sorted({tag for selection in selections for tag in selection})
    sel_col = {selection: f"_fields_{i}" for i, selection in enumerate(selections)}
    msgs = msgs.selectExpr("*", f"{sql_cut_records('text', tags)} AS _cut")
    msgs = msgs.selectExpr("*", *[f"{sql_flatten_fields('_cut', s, tags)} AS {name}" for s, name in sel_col.items()])
    by_type = []
    for t, rs in rules.by_type.items():
        structs = []
        for p in rs.passes:
            n = f"size({sel_col[p.records]})"
            cells = ", ".join(f"get({sel_col[p.records]}, {i})" for i in p.cells if i != p.width)
            structs.append(
                f"named_struct('pass_no', {p.pass_no}, 'width', {p.width}, 'n_fields', {n}, 'keyed', {'true' if p.factors else 'false'}, "
                f"'cells', CASE WHEN {n} = {p.width} THEN CAST(array({cells}) AS ARRAY<STRING>) END)"
            )
        by_type.append((f"msg_type = {_q(t)}", f"array({', '.join(structs)})"))
    return msgs.selectExpr("msg_seq", "msg_type", *(keep or []), f"{_sql_case(by_type)} AS passes")


def pass_rows(cut: DataFrame, rules: Rules) -> DataFrame:
    """One row per pass of the messages that ``cut_messages`` gives, with their ``text``.

    ``n_fields`` counts the kept fields, ``width_ok`` says whether they number the
    pass width, ``cells`` holds the pass's projected cells (NULL unless the width
    matches; position ``width`` is the text with quotes doubled), ``key_text`` the
    factor cells concatenated and ``dispatch_key`` that text read as an integer.
    """
    keep = [c for c in cut.columns if c not in ("msg_seq", "msg_type", "passes")]
    # not the bare column: a filter on its size would be added below, and cut every message again
    passes = f"CASE WHEN msg_type IN ({_tags(rules.by_type)}) THEN passes END"
    exploded = cut.selectExpr("msg_seq", "msg_type", *keep, f"explode({passes}) AS p")
    with_text = []
    for t, rs in rules.by_type.items():
        for p in rs.passes:
            cells = "p.cells"
            for at in [k for k, i in enumerate(p.cells) if i == p.width]:
                cells = f"array_insert({cells}, {at + 1}, replace(text, \"'\", \"''\"))"
            if cells != "p.cells":
                with_text.append((f"msg_type = {_q(t)} AND p.pass_no = {p.pass_no}", cells))
    key_branches = []
    for t, rs in rules.by_type.items():
        for p in rs.passes:
            if p.factors:
                parts = ", ".join(f"get(cells, {i})" for i in p.factors)
                key_branches.append((f"msg_type = {_q(t)} AND pass_no = {p.pass_no}", f"concat({parts})"))
    rows = exploded.selectExpr(
        "msg_seq",
        "msg_type",
        *keep,
        "p.pass_no AS pass_no",
        "p.width AS width",
        "p.n_fields AS n_fields",
        "p.n_fields = p.width AS width_ok",
        "p.keyed AS keyed",
        f"{_sql_case(with_text, 'p.cells')} AS cells",
    )
    key_text = _sql_case(key_branches, "CAST(NULL AS STRING)")
    return rows.selectExpr("*", f"{key_text} AS key_text").selectExpr(
        "*",
        f"CASE WHEN key_text RLIKE {_q(INTEGER_PATTERN)} THEN try_cast(key_text AS INT) END AS dispatch_key",
    )


def fired_cases(passes: DataFrame, rules: Rules, idle: bool = False) -> DataFrame:
    """Every case a pass row fires: keyed passes fire the cases whose value equals
    the dispatch key, passes without factors fire all their cases.  ``idle`` keeps
    the pass rows that fire none, with a NULL case.

    The case table has a few rows (bounded in ``build_rules``), so it is broadcast.
    """
    # what a case sets is zipped here, once per case instead of once per change
    sets = "arrays_zip(set_kind, set_idx, set_lit) AS set_sources", "arrays_zip(set_cols, set_max, set_notnull) AS set_limits"
    keyed = " OR ".join(f"msg_type = {_q(t)} AND pass_no = {p.pass_no}" for t, rs in rules.by_type.items() for p in rs.passes if p.factors) or "false"
    # the value is a join key, so a row meets only the cases it fires; passes without factors have none
    table = case_table(passes.sparkSession, rules).where(f"NOT ({keyed}) OR value IS NOT NULL")
    cases = F.broadcast(table.selectExpr("*", *sets, f"CASE WHEN {keyed} THEN value END AS fires_on").alias("r"))
    p = passes.where("true" if idle else "width_ok").alias("m")
    cond = F.expr("m.width_ok AND m.msg_type = r.msg_type AND m.pass_no = r.pass_no AND m.dispatch_key <=> r.fires_on")
    joined = p.join(cases, cond, "left" if idle else "inner")
    keep = [f"m.{c}" for c in passes.columns]
    rule_cols = [f"r.{c}" for c in case_table_columns() if c not in ("msg_type", "pass_no")]
    return joined.selectExpr(*keep, *rule_cols, "r.set_sources", "r.set_limits")


def case_table_columns() -> list[str]:
    from quayflow.plans.rules import CASE_TABLE_SCHEMA

    return [f.name for f in CASE_TABLE_SCHEMA.fields]


def change_rows(fired: DataFrame) -> DataFrame:
    """Turn fired cases into change rows with normalised values and constraint results.

    ``set_vals`` holds each set column's stored value as text: empty text is NULL
    and ``int`` columns hold the integer read from the text (``09`` becomes ``9``;
    text that is no integer becomes NULL).  ``failed`` lists, in the target's
    declared column order, the set columns that break ``not_null`` or
    ``max_bytes`` (UTF-8 bytes).  ``key_val`` is the value of the target key the
    change is about: the set key for inserts, the matched key cell for updates.
    """
    raw_vals = (
        "transform(set_sources, z -> CASE "
        "WHEN z.set_kind = 'cell' THEN get(cells, z.set_idx) "
        "WHEN z.set_kind = 'lit' THEN z.set_lit "
        "WHEN z.set_kind = 'raw' THEN text END)"
    )
    norm = (
        f"zip_with({raw_vals}, set_type, (v, t) -> CASE WHEN t = 'int' THEN "
        f"CAST(CASE WHEN v RLIKE {_q(INTEGER_PATTERN)} THEN try_cast(v AS INT) END AS STRING) "
        f"ELSE nullif(v, '') END)"
    )
    # generated, not projected: filters on the verdict would otherwise compute the values again
    df = fired.selectExpr("*", f"explode(array({norm})) AS set_vals")
    failed = (
        "filter(zip_with(set_limits, set_vals, (z, v) -> "
        "CASE WHEN (z.set_notnull AND v IS NULL) "
        "OR (z.set_max IS NOT NULL AND octet_length(v) > z.set_max) THEN z.set_cols END), "
        "x -> x IS NOT NULL)"
    )
    key_val = (
        "CASE WHEN action = 'insert' THEN get(set_vals, CAST(array_position(set_cols, key_col) AS INT) - 1) "
        "ELSE nullif(get(cells, key_idx), '') END"
    )
    df = df.selectExpr("*", f"{failed} AS failed", f"{key_val} AS key_val")
    return df.selectExpr("*", "size(failed) = 0 AS accepted")


def set_value_sql(col_name: str) -> str:
    """SQL text of ``set_value``."""
    return f"get(set_vals, CAST(array_position(set_cols, '{col_name}') AS INT) - 1)"


def set_value(col_name: str) -> Column:
    """The stored value a change sets for a column (NULL when not set or empty)."""
    return F.expr(set_value_sql(col_name))


def bound_arguments() -> Column:
    """A fired case's statement arguments: the cells at its ``vs`` indexes."""
    return F.transform(F.col("vs"), lambda i: F.get(F.col("cells"), i))


def render_statement(template: Column, args: Column) -> Column:
    """Replace the k-th ``%s`` of the template with the k-th argument, verbatim.

    Splitting on the slot marker and zipping pieces with arguments keeps any
    ``%`` or quote inside an argument as it is; surplus arguments are ignored.
    """
    pieces = F.split(F.coalesce(template, F.lit("")), "%s", -1)
    # each piece follows the argument of the slot before it; the first has none
    before = F.concat(F.array(F.lit("")), F.coalesce(args, F.array().cast("array<string>")))
    return F.array_join(F.zip_with(pieces, before, lambda piece, arg: F.concat(F.coalesce(arg, F.lit("")), piece)), "")
