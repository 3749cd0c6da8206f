"""The message-to-table pipeline: messages, change log, port calls, archive, rejects.

``Pipeline`` holds what one run shares (the compiled rules, the de-duplicated
messages and the id bucket cut points) and builds every derived table lazily as
DataFrames.  Each table is one declarative plan; only the ordered-change step
materialises an intermediate result (a reliable checkpoint).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayflow.functions.text import INTEGER_PATTERN, too_short
from quayflow.operators.fold import FoldResult, StateMachine, apply_ordered_changes, compile_state_machine
from quayflow.operators.ids import dense_ids, quantile_splits
from quayflow.plans.extract import change_rows, cut_messages, fired_cases, pass_rows, set_value
from quayflow.plans.rules import Case, Rules, Target, iter_cases, load_rules, passes_into
from quayflow.sources.broker import add_text_columns, distinct_messages, read_broker_table

PORT_CALLS = "port_calls"
ARCHIVE = "message_archive"

# Rows of the change log per range partition of the ordered-change step, and
# per id bucket: sizes that keep one task's share of the work in memory.
ROWS_PER_PARTITION = 200_000

# What identifies a change, or a refusal.
CHANGE = ["msg_seq", "pass_no", "case_no"]

REJECTS_SCHEMA = "msg_seq bigint, pass_no int, case_no int, reason string, raw string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def typed_columns(target: Target, source: dict[str, Column] | None = None) -> list[Column]:
    """Target columns cast to their declared types (``int`` or ``string``)."""
    out = []
    for c in target.columns:
        v = source[c.name] if source else F.col(c.name)
        out.append(v.cast("int" if c.type == "int" else "string").alias(c.name))
    return out


@dataclass
class Pipeline:
    spark: SparkSession
    broker: DataFrame
    rules: Rules
    n_id_buckets: int | None = None
    fold_partitions: int | None = None
    message_columns: tuple[str, ...] = ()  # more columns of the messages that changes carry
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, types: list[str] | None = None) -> Pipeline:
        rules = load_rules(spark, table_path(data_dir, "rule_files"))
        if types is not None:
            rules = rules.restrict(types)
        return cls(spark, read_broker_table(spark, table_path(data_dir, "edi_messages")), rules)

    def port_call_pipeline(self) -> Pipeline:
        """The same run restricted to the message types that feed ``port_calls``."""
        return Pipeline(
            self.spark,
            self.broker,
            self.rules.restrict(self.rules.types_for_target(PORT_CALLS)),
            self.n_id_buckets,
            self.fold_partitions,
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist an intermediate read by several branches of one job (memory,
        spilling to disk; lost blocks are recomputed from lineage); ``release``
        drops every kept frame."""
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cache.setdefault("kept", []).append(kept)
        # materialise now: branches that run concurrently would otherwise each
        # compute the frame before the cache is filled
        self._cache[("rows", id(kept))] = kept.count()
        return kept

    def partitions_for(self, df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
        """Partitions for a kept frame: the session's shuffle partitions, or more
        when the frame is large, so each task's share stays bounded."""
        base = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = self._cache.get(("rows", id(df)), 0)
        return max(base, -(-rows // rows_per_partition))

    def release(self, only: DataFrame | None = None) -> None:
        kept = self._cache.get("kept", [])
        for df in [d for d in kept if only is None or d is only]:
            df.unpersist()
            kept.remove(df)
            for name in [k for k, v in self._cache.items() if v is df]:
                del self._cache[name]

    # --- shared inputs ------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return distinct_messages(self.broker)

    @cached_property
    def splits(self) -> list[int]:
        """Id bucket cut points on ``msg_seq``: four buckets per shuffle partition,
        or one per ``ROWS_PER_PARTITION`` broker records when that is more."""
        if self.n_id_buckets:
            n = self.n_id_buckets
        else:
            n = 4 * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = self.broker.count()
            n = max(n, -(-rows // ROWS_PER_PARTITION))
        return quantile_splits(self.broker, "msg_seq", n)

    @cached_property
    def passes(self) -> DataFrame:
        return self._pass_rows(distinct_messages(self.broker, self.rules.types))

    def _pass_rows(self, messages: DataFrame) -> DataFrame:
        return pass_rows(cut_messages(messages, self.rules, ["raw", "text", *self.message_columns]), self.rules)

    def delivered_passes(self) -> DataFrame:
        """Pass rows of every delivered copy of a message, or the kept ones if they are shared.

        Copies give equal rows, so a job that keeps few of them drops the copies last,
        and the other messages are never shuffled."""
        return self.passes if "passes" in self.__dict__ else self._pass_rows(add_text_columns(self.broker))

    def share_extraction(self) -> None:
        """Keep what became of every pass row for a job that derives several outputs from it
        (port calls, archive, rejects), so messages are cut and their values read once.

        A message's own text is kept only where it is refused."""
        names = [*CHANGE, "msg_type", "target", "action", "set_cols", "set_vals", "key_val", "failed", "accepted", "reason", *self.message_columns]
        kept = self.keep(self._outcomes(self.passes).selectExpr(*names, "CASE WHEN reason IS NOT NULL THEN raw END AS raw"))
        self.__dict__["outcomes"], self.__dict__["changes"] = kept, kept.where("case_no IS NOT NULL")

    def share_passes(self) -> None:
        """Keep the pass rows, for replays under rules that cut messages in the same way."""
        self.__dict__["passes"] = self.keep(self.passes)
        self.__dict__.pop("fired", None)
        self.__dict__.pop("changes", None)

    def _outcomes(self, passes: DataFrame) -> DataFrame:
        """The cases that pass rows fire, and the rows that fire none, with the ``reason`` if refused."""
        cases = change_rows(fired_cases(passes, self.rules, idle=True))
        constraint = F.when(F.col("case_no").isNotNull() & ~F.col("accepted"), F.lit("constraint"))
        return cases.withColumn("reason", F.coalesce(self.pass_reject_reason(), constraint))

    @cached_property
    def fired(self) -> DataFrame:
        """Every fired case of every pass, without the values it sets."""
        return fired_cases(self.passes, self.rules)

    @cached_property
    def changes(self) -> DataFrame:
        """Every fired case of every pass as a change row (accepted or not)."""
        return change_rows(self.fired)

    def changes_of(self, target: str) -> DataFrame:
        """The changes of one target, from the passes that have cases for it; messages that
        are already cut for several outputs are not cut again."""
        if {"outcomes", "passes"} & self.__dict__.keys() or not (rules := passes_into(self.rules, target)).by_type:
            changes = self.changes
        else:
            changes = replace(self, rules=rules, _cache={}).changes
        return changes.where(F.col("target") == target)

    def failed_changes(self) -> DataFrame:
        """The change rows that break a constraint."""
        failed = change_rows(fired_cases(self.delivered_passes(), self.rules)).where("NOT accepted")
        return failed.dropDuplicates(CHANGE)

    def state_machine(self, target: str = PORT_CALLS) -> StateMachine:
        key = ("sm", target)
        if key not in self._cache:
            self._cache[key] = compile_state_machine(self.rules, target)
        return self._cache[key]

    # --- the change log of one target -------------------------------------------
    def accepted_changes(
        self,
        target: str = PORT_CALLS,
        actions: tuple[str, ...] = ("insert", "update"),
        changes: DataFrame | None = None,
        carry: tuple[str, ...] = (),
    ) -> DataFrame:
        """Accepted changes of one target with their values, extracted once and kept."""
        name = ("accepted", target, actions, id(changes), carry)
        if name in self._cache:
            return self._cache[name]
        sm = self.state_machine(target)
        ch = (changes if changes is not None else self.changes_of(target)).where(
            (F.col("target") == target) & F.col("accepted") & F.col("action").isin(list(actions))
        )
        # A case always sets the same columns, so where its values are is known beforehand.
        cases = [(t, p.pass_no, c) for t, p, c in iter_cases(self.rules) if c.target == target]
        whens = " ".join(f"WHEN msg_type = '{t}' AND pass_no = {p} AND case_no = {c.case_no} THEN {i}" for i, (t, p, c) in enumerate(cases))
        columns = sm.target.column_names

        def by_case(numbers: list[int | None]) -> str:
            return f"get(CAST(array({', '.join('NULL' if n is None else str(n) for n in numbers)}) AS ARRAY<INT>), rule)"

        def value(column: str) -> str:
            places = [[x for x in columns if x in c.set].index(column) if column in c.set else None for _t, _p, c in cases]
            return f"get(set_vals, {by_case(places)}) AS {column}"

        updates = sm.case_index()
        upd = by_case([updates.get((t, p, c.case_no)) for t, p, c in cases])
        rows = ch.selectExpr("*", f"{f'CASE {whens} END' if cases else 'CAST(NULL AS INT)'} AS rule")
        rows = rows.selectExpr(
            "key_val AS key", *CHANGE, "msg_type", *carry, "action = 'insert' AS is_insert", f"coalesce({upd}, -1) AS upd", *map(value, columns)
        )
        state0 = sm.state_sql({g: g for g in sm.guard_cols})
        self._cache[name] = self.keep(
            rows.selectExpr("key", *CHANGE, "msg_type", *[c.split(" AS ")[-1] for c in carry], "is_insert", "upd", f"CASE WHEN is_insert THEN {state0} END AS s0", *columns)
        )
        return self._cache[name]

    def target_log(
        self,
        target: str = PORT_CALLS,
        id_start: int | Column = 1,
        actions: tuple[str, ...] = ("insert", "update"),
        changes: DataFrame | None = None,
        carry: tuple[str, ...] = (),
    ) -> DataFrame:
        """Accepted changes of one target, shaped for the ordered-change operator.

        Inserts get their ids here: dense from ``id_start`` in change order.  ``carry``
        gives more columns to keep, as SQL over the message's own."""
        tgt = self.state_machine(target).target
        log = self.accepted_changes(target, actions, changes, carry)
        self._cache["last_log"] = log
        inserts = dense_ids(
            log.where("is_insert"), ["msg_seq", "pass_no", "case_no"], self.splits, id_start, tgt.id
        )
        updates = log.where(~F.col("is_insert")).withColumn(tgt.id, F.lit(None).cast("long"))
        return inserts.unionByName(updates)

    def fold(
        self,
        target: str = PORT_CALLS,
        base: DataFrame | None = None,
        actions: tuple[str, ...] = ("insert", "update"),
        changes: DataFrame | None = None,
        id_start: int | None = None,
    ) -> FoldResult:
        key = ("fold", target, id(base), actions, id(changes), id_start)
        if key not in self._cache:
            sm = self.state_machine(target)
            start: int | Column = 1
            if id_start is not None:
                start = id_start
            elif base is not None:
                top = base.agg(F.max(sm.target.id)).first()[0]
                start = int(top or 0) + 1
            log = self.target_log(target, start, actions, changes)
            n = self.fold_partitions or self.partitions_for(self._cache["last_log"])
            self._cache[key] = apply_ordered_changes(log, sm, base, n)
            # the fold's chunk pass is checkpointed; the log it read is no longer needed
            self.release(self._cache.pop("last_log", None))
        return self._cache[key]

    def fold_with_steps(self, target: str = PORT_CALLS, carry: tuple[str, ...] = ()) -> tuple[DataFrame, FoldResult]:
        """The change log of an initially empty target, and its fold with all steps of every row."""
        log = self.target_log(target, carry=carry)
        n = self.fold_partitions or self.partitions_for(self._cache["last_log"])
        return log, apply_ordered_changes(log, self.state_machine(target), None, n, steps=True)

    def versions(self, target: str = PORT_CALLS) -> DataFrame:
        """Every version of every row inserted into an initially empty target.

        A row's first version is its insert.  Each later message that changes a value
        gives the next one, with all values after that message; ``valid_to`` is when the
        following version began."""
        if "received_at" not in self.message_columns:
            dated = replace(self, message_columns=(*self.message_columns, "received_at"), _cache={})
            return dated.versions(target)
        sm = self.state_machine(target)
        tgt = sm.target
        log, result = self.fold_with_steps(target, ("unix_micros(received_at) AS received",))
        steps = result.steps
        inserts = log.where("is_insert")

        def is_set(column: str) -> str:
            setting = [i for i, (t, p, c) in enumerate(sm.cases) if column in self.case(t, p, c).set]
            return f"(is_insert OR upd IN ({', '.join(map(str, setting)) or 'NULL'}))"

        # Within a row, by change order; a row's versions are few beside the table.
        so_far = f"OVER (PARTITION BY {tgt.id} ORDER BY msg_seq, pass_no, case_no)"
        after = [f"last(CASE WHEN {is_set(c)} THEN struct({c} AS v) END, true) {so_far}.v AS {c}" for c in tgt.column_names]
        ends = f"lead(msg_seq) {so_far} IS DISTINCT FROM msg_seq AS last_of_message"
        states = inserts.unionByName(steps).selectExpr(tgt.id, "msg_seq", "pass_no", "case_no", "received", ends, *after).where("last_of_message")
        values = f"struct({', '.join(tgt.column_names)})"
        changed = states.selectExpr("*", f"lag({values}) {so_far} IS DISTINCT FROM {values} AS changed").where("changed")
        by_version = f"OVER (PARTITION BY {tgt.id} ORDER BY msg_seq)"
        return changed.selectExpr(
            f"CAST({tgt.id} AS BIGINT) AS {tgt.id}", f"row_number() {by_version} AS version", "msg_seq",
            "timestamp_micros(received) AS valid_from", f"timestamp_micros(lead(received) {by_version}) AS valid_to",
            *[f"CAST({c.name} AS {'INT' if c.type == 'int' else 'STRING'}) AS {c.name}" for c in tgt.columns],
        )

    def case(self, msg_type: str, pass_no: int, case_no: int) -> Case:
        return next(c for t, p, c in iter_cases(self.rules) if (t, p.pass_no, c.case_no) == (msg_type, pass_no, case_no))

    # --- outputs ------------------------------------------------------------------
    def port_calls(
        self,
        base: DataFrame | None = None,
        actions: tuple[str, ...] = ("insert", "update"),
        changes: DataFrame | None = None,
        id_start: int | None = None,
    ) -> DataFrame:
        """The port-call table after every change, as ``id`` plus the target columns.

        New ids start after the highest id of ``base``, or at ``id_start``."""
        sm = self.state_machine(PORT_CALLS)
        res = self.fold(PORT_CALLS, base, actions, changes, id_start)
        tgt = sm.target
        out = res.inserted.select(F.col(tgt.id).cast("long").alias(tgt.id), *typed_columns(tgt))
        if res.existing is not None:
            out = out.unionByName(
                res.existing.select(F.col(tgt.id).cast("long").alias(tgt.id), *typed_columns(tgt))
            )
        return out

    def archive(self) -> DataFrame:
        """One row per accepted archive insert: id from 1 in ``msg_seq`` order."""
        ch = self.keep(
            self.changes.where(
                (F.col("target") == ARCHIVE) & F.col("accepted") & (F.col("action") == "insert")
            ).select(
                "msg_seq",
                "pass_no",
                "case_no",
                "msg_type",
                set_value("vslname").alias("vslname"),
                set_value("content").alias("content"),
            )
        )
        out = dense_ids(ch, ["msg_seq", "pass_no", "case_no"], self.splits, 1, "id")
        return out.select("id", "msg_seq", "msg_type", "vslname", "content")

    def inserted_rows(self, target: str) -> DataFrame:
        """An insert-only target: one row per accepted insert, ids from 1 in change order."""
        tgt = self.rules.targets[target]
        ch = self.changes.where(
            (F.col("target") == target) & F.col("accepted") & (F.col("action") == "insert")
        ).select("msg_seq", "pass_no", "case_no", *[set_value(c).alias(c) for c in tgt.column_names])
        out = dense_ids(ch, ["msg_seq", "pass_no", "case_no"], self.splits, 1, tgt.id)
        return out.select(F.col(tgt.id), "msg_seq", *typed_columns(tgt))

    def pass_reject_reason(self) -> Column:
        """Why a pass row is refused: ``width``, ``bad_key`` (no integer key) or
        ``no_rule`` (no case has that value, however large); NULL when it is not refused."""
        has_case = F.lit(False)
        for t, rs in self.rules.by_type.items():
            for ps in rs.passes:
                vals = [c.value for c in ps.cases if c.value is not None]
                if vals:
                    has_case = F.when(
                        (F.col("msg_type") == t) & (F.col("pass_no") == ps.pass_no),
                        F.col("dispatch_key").isin(vals),
                    ).otherwise(has_case)
        return (
            F.when(~F.col("width_ok"), F.lit("width"))
            .when(F.col("keyed") & ~F.coalesce(F.col("key_text").rlike(INTEGER_PATTERN), F.lit(False)), F.lit("bad_key"))
            .when(F.col("keyed") & ~F.coalesce(has_case, F.lit(False)), F.lit("no_rule"))
        )

    def rejects(self, with_type: bool = False) -> DataFrame:
        """Refused messages and changes with their reasons (and type, if asked)."""
        short = add_text_columns(self.broker).where(too_short(F.col("raw"), F.col("text"))).select(
            "msg_type",
            "msg_seq",
            F.lit(None).cast("int").alias("pass_no"),
            F.lit(None).cast("int").alias("case_no"),
            F.lit("too_short").alias("reason"),
            "raw",
        )
        # a pass row is refused itself, or fires cases of which some are
        outcomes = self.__dict__["outcomes"] if "outcomes" in self.__dict__ else self._outcomes(self.delivered_passes())
        refused = outcomes.select("msg_type", *CHANGE, "reason", "raw").where(F.col("reason").isNotNull())
        out = short.unionByName(refused).dropDuplicates(CHANGE)
        return out if with_type else out.drop("msg_type")


def empty_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REJECTS_SCHEMA)


PORT_CALL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        *[
            T.StructField(c, T.IntegerType() if c in ("flag", "canceled") else T.StringType())
            for c in [
                "vslid",
                "vslname",
                "vslnamecn",
                "expvoy",
                "impvoy",
                "berpln",
                "unberpln",
                "port",
                "berthcode",
                "beract",
                "unberact",
                "flag",
                "canceled",
            ]
        ],
    ]
)
