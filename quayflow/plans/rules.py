"""Routing and change rules.

One JSON document per message type says which records form each extraction
pass, which positions become cells, which cells form the dispatch key and what
each case inserts into or updates in a target table.  Rule files are small
configuration (a handful of documents), so they are read once on the driver and
compiled into (a) a tiny case table that is broadcast into the extraction plan
and (b) the state machine the ordered-change operator runs on.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]
)

# Upper bound on compiled cases; the case table is broadcast, so its size is checked.
MAX_CASES = 10_000


@dataclass(frozen=True)
class TargetColumn:
    name: str
    type: str  # "string" or "int"
    max_bytes: int | None
    not_null: bool


@dataclass(frozen=True)
class Target:
    name: str
    key: str
    id: str
    columns: tuple[TargetColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> TargetColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


@dataclass(frozen=True)
class Source:
    """Where a set or match value comes from: a cell, a literal or the message."""

    kind: str  # "cell", "lit" or "raw"
    index: int | None = None
    literal: str | None = None


@dataclass(frozen=True)
class Case:
    case_no: int
    target: str
    action: str  # "insert" or "update"
    set: dict[str, Source]
    match: dict[str, Source]
    value: int | None
    sql: str
    vs: tuple[int, ...]


@dataclass(frozen=True)
class Pass:
    pass_no: int
    records: tuple[str, ...]
    width: int
    cells: tuple[int, ...]
    names: tuple[str, ...]
    factors: tuple[int, ...]
    cases: tuple[Case, ...]


@dataclass(frozen=True)
class RuleSet:
    msg_type: str
    targets: dict[str, Target]
    passes: tuple[Pass, ...]

    def first_keyed_pass(self) -> Pass:
        for p in self.passes:
            if p.factors:
                return p
        return self.passes[0]


@dataclass
class Rules:
    """All rule sets, by message type, plus the merged target schemas."""

    by_type: dict[str, RuleSet]
    targets: dict[str, Target] = field(default_factory=dict)

    @property
    def types(self) -> list[str]:
        return list(self.by_type)

    def types_for_target(self, target: str) -> list[str]:
        return [t for t, rs in self.by_type.items() if target in rs.targets]

    def restrict(self, types: list[str]) -> Rules:
        return build_rules([self.by_type[t] for t in types if t in self.by_type])


def passes_into(rules: Rules, target: str) -> Rules:
    """The same rules with only the passes that can change one target."""
    by_type = {}
    for t, rs in rules.by_type.items():
        passes = tuple(p for p in rs.passes if any(c.target == target for c in p.cases))
        if passes:
            by_type[t] = replace(rs, passes=passes)
    return replace(rules, by_type=by_type)


def without_cases(rules: Rules, msg_type: str, values: list[int]) -> Rules:
    """The rules without the cases of some dispatch keys of one message type."""
    changed = dict(rules.by_type)
    if msg_type in changed:
        passes = (replace(p, cases=tuple(c for c in p.cases if c.value not in values)) for p in changed[msg_type].passes)
        changed[msg_type] = replace(changed[msg_type], passes=tuple(passes))
    return build_rules(list(changed.values()))


def _source(spec: Any) -> Source:
    if isinstance(spec, bool):
        raise ValueError(f"bad value source {spec!r}")
    if isinstance(spec, int):
        return Source("cell", index=spec)
    if isinstance(spec, dict) and "lit" in spec:
        return Source("lit", literal=str(spec["lit"]))
    if isinstance(spec, dict) and spec.get("raw") is True:
        return Source("raw")
    raise ValueError(f"bad value source {spec!r}")


def parse_rule_document(body: str) -> RuleSet:
    """Parse one rule document; invalid JSON or a malformed rule raises."""
    doc = json.loads(body)
    targets = {}
    for name, t in doc["targets"].items():
        cols = tuple(
            TargetColumn(c, spec["type"], spec.get("max_bytes"), bool(spec.get("not_null", False)))
            for c, spec in t["columns"].items()
        )
        targets[name] = Target(name, t["key"], t["id"], cols)
    passes = []
    for p in doc["passes"]:
        cases = []
        for c in p["cases"]:
            cases.append(
                Case(
                    case_no=int(c["case_no"]),
                    target=c["target"],
                    action=c["action"],
                    set={k: _source(v) for k, v in c.get("set", {}).items()},
                    match={k: _source(v) for k, v in c.get("match", {}).items()},
                    value=None if c.get("value") is None else int(c["value"]),
                    sql=c.get("sql", ""),
                    vs=tuple(int(i) for i in c.get("vs", [])),
                )
            )
        passes.append(
            Pass(
                pass_no=int(p["pass_no"]),
                records=tuple(p["records"]),
                width=int(p["width"]),
                cells=tuple(int(i) for i in p["cells"]),
                names=tuple(p.get("names", [])),
                factors=tuple(int(i) for i in p.get("factors", [])),
                cases=tuple(cases),
            )
        )
    rs = RuleSet(doc["msg_type"], targets, tuple(passes))
    _validate(rs)
    return rs


def _validate(rs: RuleSet) -> None:
    for p in rs.passes:
        for i in p.factors:
            if not 0 <= i < len(p.cells):
                raise ValueError(f"{rs.msg_type} pass {p.pass_no}: factor {i} is not a cell")
        for c in p.cases:
            if c.target not in rs.targets:
                raise ValueError(f"{rs.msg_type}: unknown target {c.target}")
            tgt = rs.targets[c.target]
            if c.action not in ("insert", "update"):
                raise ValueError(f"{rs.msg_type}: unknown action {c.action}")
            for col in list(c.set) + list(c.match):
                tgt.column(col)
            for src in list(c.set.values()) + list(c.match.values()):
                if src.kind == "cell" and not 0 <= src.index < len(p.cells):
                    raise ValueError(f"{rs.msg_type} case {c.case_no}: cell {src.index} out of range")
            if c.action == "insert" and tgt.key not in c.set:
                raise ValueError(f"{rs.msg_type} case {c.case_no}: insert must set {tgt.key}")
            if c.action == "update":
                if tgt.key in c.set:
                    raise ValueError(f"{rs.msg_type} case {c.case_no}: updates may not set the key")
                if c.match.get(tgt.key, Source("lit")).kind != "cell":
                    raise ValueError(f"{rs.msg_type} case {c.case_no}: match the key on a cell")
                for col, src in c.match.items():
                    if col != tgt.key and src.kind != "lit":
                        raise ValueError(
                            f"{rs.msg_type} case {c.case_no}: guards must be literals ({col})"
                        )


def build_rules(rule_sets: list[RuleSet]) -> Rules:
    by_type: dict[str, RuleSet] = {}
    targets: dict[str, Target] = {}
    for rs in rule_sets:
        if rs.msg_type in by_type:
            raise ValueError(f"two rule files for {rs.msg_type}")
        by_type[rs.msg_type] = rs
        for name, t in rs.targets.items():
            if name in targets and targets[name] != t:
                raise ValueError(f"target {name} is declared differently by two rule files")
            targets[name] = t
    rules = Rules(by_type, targets)
    _check_guards(rules)
    n_cases = sum(len(p.cases) for rs in by_type.values() for p in rs.passes)
    if n_cases > MAX_CASES:
        raise ValueError(f"{n_cases} cases exceed the broadcast limit of {MAX_CASES}")
    return rules


def _check_guards(rules: Rules) -> None:
    """Guard columns may only ever be assigned literals by updates; that keeps a
    row's guard state finite, which the ordered-change operator relies on."""
    for tname in rules.targets:
        guards = {
            col
            for _t, _p, c in iter_cases(rules)
            if c.target == tname and c.action == "update"
            for col in c.match
            if col != rules.targets[tname].key
        }
        for _t, _p, c in iter_cases(rules):
            if c.target == tname and c.action == "update":
                for col, src in c.set.items():
                    if col in guards and src.kind != "lit":
                        raise ValueError(f"update case {c.case_no} sets guard {col} from data")


def iter_cases(rules: Rules):
    for t, rs in rules.by_type.items():
        for p in rs.passes:
            for c in p.cases:
                yield t, p, c


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULE_FILES_SCHEMA).parquet(path)


def load_rules(spark: SparkSession, path: str) -> Rules:
    """Read the rule-file table (a few small JSON documents) and compile it."""
    docs = read_rule_files(spark, path).orderBy("file_name").collect()
    if len(docs) > 1000:
        raise ValueError("rule table is unexpectedly large")
    return build_rules([parse_rule_document(r["body"]) for r in docs])


# --- the case table -----------------------------------------------------------

CASE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("msg_type", T.StringType(), False),
        T.StructField("pass_no", T.IntegerType(), False),
        T.StructField("case_no", T.IntegerType(), False),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("target", T.StringType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("sql", T.StringType(), True),
        T.StructField("vs", T.ArrayType(T.IntegerType()), False),
        T.StructField("set_cols", T.ArrayType(T.StringType()), False),
        T.StructField("set_kind", T.ArrayType(T.StringType()), False),
        T.StructField("set_idx", T.ArrayType(T.IntegerType()), False),
        T.StructField("set_lit", T.ArrayType(T.StringType()), False),
        T.StructField("set_type", T.ArrayType(T.StringType()), False),
        T.StructField("set_max", T.ArrayType(T.IntegerType()), False),
        T.StructField("set_notnull", T.ArrayType(T.BooleanType()), False),
        T.StructField("key_col", T.StringType(), False),
        T.StructField("key_idx", T.IntegerType(), True),
    ]
)


def case_rows(rules: Rules) -> list[tuple]:
    rows = []
    for t, p, c in iter_cases(rules):
        tgt = rules.targets[c.target]
        # set columns in the target's declared order, so failures list in that order
        cols = [col for col in tgt.column_names if col in c.set]
        srcs = [c.set[col] for col in cols]
        key_src = c.match.get(tgt.key) if c.action == "update" else c.set.get(tgt.key)
        rows.append(
            (
                t,
                p.pass_no,
                c.case_no,
                c.value,
                c.target,
                c.action,
                c.sql,
                list(c.vs),
                cols,
                [s.kind for s in srcs],
                [s.index if s.index is not None else -1 for s in srcs],
                [s.literal for s in srcs],
                [tgt.column(col).type for col in cols],
                [tgt.column(col).max_bytes for col in cols],
                [tgt.column(col).not_null for col in cols],
                tgt.key,
                key_src.index if key_src is not None and key_src.kind == "cell" else None,
            )
        )
    return rows


def _sql_literal(value, dtype: T.DataType) -> str:
    if isinstance(dtype, T.ArrayType):
        if value is None:
            return f"CAST(NULL AS {dtype.simpleString()})"
        items = ", ".join(_sql_literal(v, dtype.elementType) for v in value)
        return f"CAST(array({items}) AS {dtype.simpleString()})"
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, T.IntegerType):
        return f"CAST({int(value)} AS INT)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def case_table(spark: SparkSession, rules: Rules) -> DataFrame:
    """One row per case, built from literals in the plan (no Python-side scan);
    small by construction (checked in ``build_rules``)."""
    rows = case_rows(rules)
    if not rows:
        return spark.createDataFrame([], CASE_TABLE_SCHEMA)
    structs = []
    for row in rows:
        parts = [f"'{f.name}', {_sql_literal(v, f.dataType)}" for f, v in zip(CASE_TABLE_SCHEMA.fields, row)]
        structs.append("named_struct(" + ", ".join(parts) + ")")
    return spark.range(1).selectExpr(f"inline(array({', '.join(structs)}))")


# --- the rule table as a Spark job over the raw documents ----------------------

_CASE_JSON = T.StructType(
    [
        T.StructField("case_no", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("sql", T.StringType()),
        T.StructField("vs", T.ArrayType(T.IntegerType())),
        T.StructField("value", T.IntegerType()),
    ]
)
_PASS_JSON = T.StructType(
    [
        T.StructField("pass_no", T.IntegerType()),
        T.StructField("records", T.ArrayType(T.StringType())),
        T.StructField("width", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.IntegerType())),
        T.StructField("factors", T.ArrayType(T.IntegerType())),
        T.StructField("cases", T.ArrayType(_CASE_JSON)),
    ]
)
_DOC_JSON = T.StructType(
    [T.StructField("msg_type", T.StringType()), T.StructField("passes", T.ArrayType(_PASS_JSON))]
)


def rule_table(rule_files: DataFrame) -> DataFrame:
    """Parse every rule document into one row per case, lists in file order.

    Parsing runs in Spark with ``from_json`` in FAILFAST mode, so a body that is
    not valid JSON fails the load instead of being skipped.
    """
    doc = F.from_json("body", _DOC_JSON, {"mode": "FAILFAST"}).alias("doc")
    passes = rule_files.select(doc).select(
        "doc.msg_type", F.explode("doc.passes").alias("p")
    )
    cases = passes.select("msg_type", "p", F.explode("p.cases").alias("c"))
    return cases.select(
        "msg_type",
        F.col("p.pass_no").alias("pass_no"),
        F.col("c.case_no").alias("case_no"),
        F.col("p.records").alias("records"),
        F.col("p.width").alias("width"),
        F.col("p.cells").alias("cells"),
        F.col("p.factors").alias("factors"),
        F.col("c.value").alias("value"),
        F.col("c.target").alias("target"),
        F.col("c.action").alias("action"),
        F.col("c.sql").alias("sql"),
        F.col("c.vs").alias("vs"),
    )
