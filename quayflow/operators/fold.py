"""Ordered application of inserts and updates, per key, at any skew.

Changes to a target table arrive as an ordered log: inserts add a row, updates
set columns on every row of their key whose guard columns equal given literals
*at that moment*.  Rows of different keys never interact, but within one key the
result depends on order, and one key (a hot vessel) may hold a third of all
changes.  So the log is not grouped by key.  Instead:

1. The rule compiler proves that guard columns only ever receive literals from
   updates.  A row's future then depends only on its *guard state* (the tuple of
   guard values, each one of the rule literals or "other"), a small finite set.
   Every update is a function on that set, and so is any run of updates: runs
   compose associatively, like a parallel prefix scan.
2. The log is range-partitioned on ``(key, order)``.  Spark's range partitioner
   samples the data and cuts a hot key's sequence across as many partitions as
   its size needs; each (key, partition) piece is a *chunk* of bounded size.
3. One vectorised pass per partition (numpy inside ``mapInArrow``) computes,
   for every chunk, its summary (the end state and last assignment of every
   column for each entering state), and for each insert and update its
   chunk-local result.  The output is checkpointed, which cuts the lineage and
   fixes the chunk numbering.
4. A per-key composition over chunk summaries (a few rows per key, one row per
   partition the key spans) yields, for every chunk, the summary of all later
   chunks and the guard-state counts of the rows entering it.
5. Plain joins on ``(key, chunk)`` finish the rows in Spark SQL: final values of
   inserted rows, of existing (base) rows, and the rows each update matched.

On request every row also comes with all updates that matched it (its *steps*).  A
chunk lists the steps of the rows inserted in it, and once for each guard state those
of the rows that enter it.  Routes say which chunks a row left in some state still has
steps in, so earlier rows are joined only with chunks that touch them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayflow.plans.rules import Rules, Target, iter_cases
from quayflow.session import ensure_checkpoint_dir, ensure_package_shipped

OTHER = "other"


@dataclass
class StateMachine:
    """Guard-state machine of one target table, compiled from its update rules."""

    target: Target
    guard_cols: list[str]
    literals: dict[str, list[str]]
    tracked: list[str]
    cases: list[tuple[str, int, int]]
    app: np.ndarray  # (n_cases, n_states) bool: the update's guard holds
    trans: np.ndarray  # (n_cases, n_states) int: state after the update
    setc: np.ndarray  # (n_cases, n_tracked) bool: the update sets the column

    @property
    def n_states(self) -> int:
        return int(np.prod([len(self.literals[g]) + 1 for g in self.guard_cols], dtype=np.int64))

    def strides(self) -> list[int]:
        out, s = [], 1
        for g in self.guard_cols:
            out.append(s)
            s *= len(self.literals[g]) + 1
        return out

    def encode(self, comps: tuple[int, ...]) -> int:
        return int(sum(c * st for c, st in zip(comps, self.strides())))

    def decode(self, state: int) -> tuple[int, ...]:
        return tuple(
            (state // st) % (len(self.literals[g]) + 1)
            for g, st in zip(self.guard_cols, self.strides())
        )

    def with_questions(self) -> StateMachine:
        """The same machine with a second set of cases after the first: each matches the
        rows that the update would match, and changes nothing."""
        same = np.tile(np.arange(self.n_states), (len(self.app), 1))
        return replace(
            self,
            app=np.concatenate([self.app, self.app]),
            trans=np.concatenate([self.trans, same]),
            setc=np.concatenate([self.setc, np.zeros_like(self.setc)]),
        )

    def case_index(self) -> dict[tuple[str, int, int], int]:
        return {c: i for i, c in enumerate(self.cases)}

    # --- Spark expressions over the state -----------------------------------
    def state_of(self, values: dict[str, Column]) -> Column:
        """Guard state of a row from its stored guard values (text)."""
        expr = F.lit(0)
        for g, st in zip(self.guard_cols, self.strides()):
            lits = self.literals[g]
            comp = F.lit(len(lits))
            for i in reversed(range(len(lits))):
                comp = F.when(values[g] == F.lit(lits[i]), F.lit(i)).otherwise(comp)
            expr = expr + comp * F.lit(st)
        return expr.cast("int")

    def state_sql(self, values: dict[str, str]) -> str:
        """SQL text of ``state_of`` (values given as SQL expressions)."""
        terms = []
        for g, st in zip(self.guard_cols, self.strides()):
            lits = self.literals[g]
            whens = " ".join(f"WHEN {values[g]} = '{v}' THEN {i}" for i, v in enumerate(lits))
            terms.append(f"(CASE {whens} ELSE {len(lits)} END) * {st}")
        return "CAST(" + (" + ".join(terms) or "0") + " AS INT)"

    def guard_sql(self, g: str, state: str, original: str) -> str:
        """SQL text of ``guard_value``."""
        i = self.guard_cols.index(g)
        st = self.strides()[i]
        lits = self.literals[g]
        comp = f"pmod(CAST(floor(({state}) / {st}) AS INT), {len(lits) + 1})"
        whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in enumerate(lits))
        return f"CASE {comp} {whens} ELSE {original} END"

    def guard_value(self, g: str, state: Column, original: Column) -> Column:
        """A guard column's value in ``state``: its literal, or the original value."""
        i = self.guard_cols.index(g)
        st = self.strides()[i]
        lits = self.literals[g]
        comp = F.pmod(F.floor(state / F.lit(st)).cast("int"), F.lit(len(lits) + 1))
        out = original
        for k in reversed(range(len(lits))):
            out = F.when(comp == F.lit(k), F.lit(lits[k])).otherwise(out)
        return out


def compile_state_machine(rules: Rules, target: str) -> StateMachine:
    tgt = rules.targets[target]
    updates = [
        (t, p.pass_no, c)
        for t, p, c in iter_cases(rules)
        if c.target == target and c.action == "update"
    ]
    guard_cols = [
        col
        for col in tgt.column_names
        if col != tgt.key and any(col in c.match for _t, _p, c in updates)
    ]
    literals: dict[str, list[str]] = {}
    for g in guard_cols:
        vals: list[str] = []
        for _t, _p, c in updates:
            for src in (c.match.get(g), c.set.get(g)):
                if src is not None and src.literal not in vals:
                    vals.append(src.literal)
        literals[g] = vals
    tracked = [
        col
        for col in tgt.column_names
        if col != tgt.key and col not in guard_cols and any(col in c.set for _t, _p, c in updates)
    ]
    sm = StateMachine(
        tgt,
        guard_cols,
        literals,
        tracked,
        [(t, pno, c.case_no) for t, pno, c in updates],
        np.zeros((0, 0), bool),
        np.zeros((0, 0), np.int64),
        np.zeros((0, 0), bool),
    )
    n_states = sm.n_states
    app = np.zeros((max(len(updates), 1), n_states), bool)
    trans = np.tile(np.arange(n_states), (max(len(updates), 1), 1))
    setc = np.zeros((max(len(updates), 1), len(tracked)), bool)
    all_states = list(itertools.product(*[range(len(literals[g]) + 1) for g in guard_cols]))
    for u, (_t, _p, c) in enumerate(updates):
        for comps in all_states:
            s = sm.encode(comps)
            ok = all(
                comps[guard_cols.index(g)] == literals[g].index(src.literal)
                for g, src in c.match.items()
                if g in guard_cols
            )
            app[u, s] = ok
            if ok:
                new = list(comps)
                for g, src in c.set.items():
                    if g in guard_cols:
                        new[guard_cols.index(g)] = literals[g].index(src.literal)
                trans[u, s] = sm.encode(tuple(new))
        for k, col in enumerate(tracked):
            setc[u, k] = col in c.set
    sm.app, sm.trans, sm.setc = app, trans, setc
    return sm


# --- the vectorised chunk kernel ------------------------------------------------


def _segments(keys: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    n = len(keys)
    prev = keys.shift()
    same = ((keys == prev) | (keys.isna() & prev.isna())).to_numpy()
    new = ~same
    if n:
        new[0] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], n)
    return starts, ends


@dataclass
class ChunkResult:
    starts: np.ndarray
    ends: np.ndarray
    seg_end_state: np.ndarray  # (n_seg, S)
    seg_has: np.ndarray  # (n_seg, S, C)
    seg_val: np.ndarray  # (n_seg, S, C) object
    seg_ins_count: np.ndarray  # (n_seg, S)
    ins_rows: np.ndarray
    ins_end: np.ndarray
    ins_has: np.ndarray  # (n_ins, C)
    ins_val: np.ndarray  # (n_ins, C) object
    upd_rows: np.ndarray
    upd_hits: np.ndarray  # (n_upd, words): one bit per entering state that the update matches
    upd_matched: np.ndarray


def hit_words(hit: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit words, the first flag in the lowest bit of the first word."""
    padded = np.pad(hit.astype(bool), ((0, 0), (0, -hit.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view("<i8")


def run_chunks(
    keys: pd.Series,
    is_insert: np.ndarray,
    upd: np.ndarray,
    s0: np.ndarray,
    values: list[np.ndarray],
    sm: StateMachine,
) -> ChunkResult:
    """Chunk-local results for a key-sorted run of changes (one or more keys).

    ``upd`` is the update-case index (``-1`` for inserts), ``s0`` an insert's
    initial guard state, ``values[c]`` the value an update sets for tracked
    column ``c``.  Rows are in change order within each key.
    """
    n = len(keys)
    S, C = sm.n_states, len(sm.tracked)
    starts, ends = _segments(keys)
    seg_of = np.repeat(np.arange(len(starts)), ends - starts)
    seg_start, seg_end = starts[seg_of], ends[seg_of]
    idx = np.arange(n)
    key_null = keys.isna().to_numpy()
    is_upd = (upd >= 0) & ~key_null & ~is_insert
    cidx = np.where(is_upd, upd, 0)
    app = sm.app[cidx] & is_upd[:, None]
    trans = sm.trans[cidx]
    chg = app & (trans != np.arange(S)[None, :])
    nxt = np.empty((S, n), np.int64)
    for s in range(S):
        v = np.where(chg[:, s], idx, seg_end)
        nxt[s] = np.minimum.accumulate(v[::-1])[::-1]

    ins_rows = np.flatnonzero(is_insert)
    n_seg = len(starts)
    # queries: every insert from the event after it; every (chunk, state) from its start
    q_j = np.concatenate([ins_rows + 1, np.repeat(starts, S)])
    q_s = np.concatenate([s0[ins_rows].astype(np.int64), np.tile(np.arange(S), n_seg)])
    q_end = np.concatenate([seg_end[ins_rows], np.repeat(ends, S)])
    n_ins = len(ins_rows)
    state = q_s.copy()
    j = q_j.copy()
    active = j < q_end
    hops = []  # (query ids, first position, last position, state)
    while active.any():
        a = np.flatnonzero(active)
        ja, sa = j[a], state[a]
        k = nxt[sa, ja]
        last = np.minimum(k, q_end[a] - 1)
        hops.append((a, ja, last, sa))
        moved = k < q_end[a]
        am, km = a[moved], k[moved]
        state[am] = trans[km, state[am]]
        j[am] = km + 1
        active[a[~moved]] = False
        active[am] = j[am] < q_end[am]

    # last assignment of each tracked column along each trajectory
    setter = np.full((len(q_j), C), -1, np.int64)
    setc = sm.setc[cidx] & is_upd[:, None] if C else np.zeros((n, 0), bool)
    for c in range(C):
        ls = np.empty((S, n), np.int64)
        for s in range(S):
            v = np.where(app[:, s] & setc[:, c], idx, seg_start - 1)
            ls[s] = np.maximum.accumulate(v)
        for a, ja, last, sa in hops:
            cand = ls[sa, last]
            ok = cand >= ja
            setter[a[ok], c] = cand[ok]
    has = setter >= 0
    val = np.empty((len(q_j), C), object)
    for c in range(C):
        col = values[c]
        val[:, c] = np.where(has[:, c], col[np.maximum(setter[:, c], 0)], None)

    # rows of this chunk in each state before every event, and entering trajectories
    diff = np.zeros((S, n + 1), np.int64)
    marker = np.full((S, n), -1, np.int64)
    for a, ja, last, sa in hops:
        ins_q = a < n_ins
        np.add.at(diff, (sa[ins_q], ja[ins_q]), 1)
        np.add.at(diff, (sa[ins_q], last[ins_q] + 1), -1)
        ent = ~ins_q
        entry_state = (a[ent] - n_ins) % S
        marker[entry_state, ja[ent]] = sa[ent]
    cnt = np.cumsum(diff[:, :n], axis=1)
    pos = np.where(marker >= 0, idx[None, :], -1)
    pos = np.maximum.accumulate(pos, axis=1)
    st = np.take_along_axis(marker, np.maximum(pos, 0), axis=1)

    # every update is reported; one without a key matches nothing
    upd_rows = np.flatnonzero(~is_insert)
    if len(upd_rows):
        hit = app[upd_rows[None, :], st[:, upd_rows]]  # (S, n_upd)
        hits = hit_words(hit.T)
        matched = (app[upd_rows].T.astype(np.int64) * cnt[:, upd_rows]).sum(axis=0)
    else:
        hits = np.zeros((0, 1), np.int64)
        matched = np.zeros(0, np.int64)

    ent_end = state[n_ins:].reshape(n_seg, S)
    ins_end = state[:n_ins]
    seg_ins = np.zeros((n_seg, S), np.int64)
    np.add.at(seg_ins, (seg_of[ins_rows], ins_end), 1)
    return ChunkResult(
        starts=starts,
        ends=ends,
        seg_end_state=ent_end,
        seg_has=has[n_ins:].reshape(n_seg, S, C),
        seg_val=val[n_ins:].reshape(n_seg, S, C),
        seg_ins_count=seg_ins,
        ins_rows=ins_rows,
        ins_end=ins_end,
        ins_has=has[:n_ins],
        ins_val=val[:n_ins],
        upd_rows=upd_rows,
        upd_hits=hits,
        upd_matched=matched,
    )


def steps_in_chunks(keys: pd.Series, is_insert: np.ndarray, upd: np.ndarray, s0: np.ndarray, sm: StateMachine) -> tuple[np.ndarray, ...]:
    """Every update that matches a row, for a key-sorted run of changes.

    Returns the updates' positions, the position of the row's insert (-1 for rows that
    enter the chunk) and the guard state that such rows enter in.
    """
    n, S = len(keys), sm.n_states
    starts, ends = _segments(keys)
    seg_end = np.repeat(ends, ends - starts)
    is_upd = (upd >= 0) & ~keys.isna().to_numpy() & ~is_insert
    cases = np.where(is_upd, upd, 0)
    following = np.empty((S, n + 1), np.int64)
    following[:, n] = n
    for s in range(S):
        matching = np.where(sm.app[cases, s] & is_upd, np.arange(n), n)
        following[s, :n] = np.minimum.accumulate(matching[::-1])[::-1]
    inserts = np.flatnonzero(is_insert)
    row = np.concatenate([inserts, np.full(len(starts) * S, -1)])
    entered = np.concatenate([np.full(len(inserts), -1), np.tile(np.arange(S), len(starts))])
    at = np.concatenate([inserts + 1, np.repeat(starts, S)])
    end = np.concatenate([seg_end[inserts], np.repeat(ends, S)])
    state = np.concatenate([s0[inserts].astype(np.int64), np.tile(np.arange(S), len(starts))])
    found = []
    while len(at):
        update = following[state, at]
        on = update < end
        row, entered, end, update, state = row[on], entered[on], end[on], update[on], state[on]
        found.append((update, row, entered))
        at, state = update + 1, sm.trans[cases[update], state]
    return tuple(np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found)) if found else (np.empty(0, np.int64),) * 3


# --- Spark wiring -----------------------------------------------------------------

CHANGE_COLUMNS = ["key", "msg_seq", "pass_no", "case_no", "is_insert", "upd", "s0"]


def _pass1_schema(inp: T.StructType, sm: StateMachine) -> T.StructType:
    fields = [T.StructField(f.name, f.dataType, True) for f in inp.fields]
    fields += [
        T.StructField("kind", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("end_state", T.IntegerType()),
        T.StructField("hits", T.ArrayType(T.LongType())),
        T.StructField("matched_in", T.LongType()),
    ]
    for c in sm.tracked:
        fields += [
            T.StructField(f"_has_{c}", T.BooleanType()),
            T.StructField(f"_val_{c}", T.StringType()),
        ]
    fields += [
        T.StructField("s_end", T.ArrayType(T.IntegerType())),
        T.StructField("s_has", T.ArrayType(T.BooleanType())),
        T.StructField("s_val", T.ArrayType(T.StringType())),
        T.StructField("s_cnt", T.ArrayType(T.LongType())),
    ]
    return T.StructType(fields)


def _make_pass1(sm: StateMachine, schema: T.StructType, steps: bool = False):
    C = len(sm.tracked)
    schema = to_arrow_schema(schema)

    def rows_of(kind: str, chunk: int, taken: pa.Table, **more: pa.Array) -> Iterator[pa.RecordBatch]:
        """Rows of one kind: the taken columns and ``more``, with NULL in all others."""
        n = taken.num_rows
        more |= {"kind": pa.repeat(kind, n), "chunk": pa.repeat(chunk, n)}
        columns = [more[f.name] if f.name in more else taken[f.name] if f.name in taken.column_names else pa.nulls(n, f.type) for f in schema]
        return iter(pa.table([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema).to_batches(max_chunksize=ROWS_AT_ONCE))

    def lists(values: np.ndarray | pa.Array, rows: int) -> pa.Array:
        """One list of equal length per row."""
        offsets = np.arange(rows + 1) * (len(values) // max(rows, 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)

    def pass1(batches):
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        # texts stay in Arrow: the kernel sees keys as numbers, and values as their positions
        log = pa.Table.from_batches(batches).combine_chunks()
        chunk, n = TaskContext.get().partitionId(), log.num_rows
        keys = log["key"].combine_chunks().dictionary_encode().indices.to_pandas()
        is_insert, upd = (log[c].to_numpy() for c in ("is_insert", "upd"))
        s0 = pc.fill_null(log["s0"], 0).to_numpy()
        r = run_chunks(keys, is_insert, upd.astype(np.int64), s0.astype(np.int64), [np.arange(n)] * C, sm)

        def values(column: str, at: np.ndarray) -> pa.Array:
            return log[column].combine_chunks().take(pa.array(at, pa.int64()))

        found = {f"_has_{c}": pa.array(r.ins_has[:, k]) for k, c in enumerate(sm.tracked)}
        found |= {f"_val_{c}": values(c, r.ins_val[:, k]) for k, c in enumerate(sm.tracked)}
        yield from rows_of("I", chunk, log.take(r.ins_rows), end_state=pa.array(r.ins_end), **found)
        hits = lists(r.upd_hits.ravel(), len(r.upd_rows))
        yield from rows_of("U", chunk, log.take(r.upd_rows), hits=hits, matched_in=pa.array(r.upd_matched))
        # per chunk and state one value of each tracked column, in this order
        n_s = len(r.starts)
        by_column = pa.concat_arrays([pa.array([], pa.string()), *(values(c, r.seg_val[:, :, k].ravel()) for k, c in enumerate(sm.tracked))])
        s_val = by_column.take(pa.array(np.arange(C * n_s * sm.n_states).reshape(C, n_s * sm.n_states).T.ravel()))
        yield from rows_of(
            "S", chunk, log.select(["key"]).take(r.starts),
            s_end=lists(r.seg_end_state.ravel(), n_s), s_has=lists(r.seg_has.ravel(), n_s), s_val=lists(s_val, n_s), s_cnt=lists(r.seg_ins_count.ravel(), n_s),
        )
        if steps:
            update, row, entered = steps_in_chunks(keys, is_insert, upd.astype(np.int64), s0.astype(np.int64), sm)
            for i in range(0, len(update), ROWS_AT_ONCE):
                some = slice(i, i + ROWS_AT_ONCE)
                ids = log[sm.target.id].combine_chunks().take(pa.array(row[some], mask=row[some] < 0))
                yield from rows_of("V", chunk, log.take(update[some]), end_state=pa.array(entered[some]), **{sm.target.id: ids})

    return pass1


ROWS_AT_ONCE = 100_000


def _make_routes(sm: StateMachine):
    """For a key in several chunks: the later chunks in which a row that leaves chunk
    ``chunk`` in state ``end_state`` has steps, and the state it enters each in."""

    def routes(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("chunk")
        chunks, ends = summaries["chunk"].to_numpy(np.int64), np.stack([np.asarray(x, np.int64) for x in summaries["s_end"]])
        touched = [set(x) for x in summaries["entered"]]
        rows, then = [], [()] * sm.n_states
        for i in range(len(chunks) - 1, -1, -1):
            # ``then[s]``: linked list of the stops ahead of a row that leaves this chunk in state s
            for s, stops in enumerate(then):
                while stops:
                    (chunk, state), stops = stops
                    rows.append((summaries["key"].iloc[0], chunks[i], s, chunk, state))
            then = [((chunks[i], s), then[ends[i, s]]) if s in touched[i] else then[ends[i, s]] for s in range(sm.n_states)]
        return pd.DataFrame(rows, columns=["key", "chunk", "end_state", "later_chunk", "later_state"])

    return routes


def _row_steps(p1: DataFrame, sm: StateMachine, columns: list[str]) -> DataFrame:
    """All steps with the id of their row."""
    steps = p1.where("kind = 'V'")
    own = steps.where("end_state < 0").select(*columns)
    entering = steps.where("end_state >= 0").drop(sm.target.id)
    entered = entering.groupBy("key", "chunk").agg(F.collect_set("end_state").alias("entered"))
    summaries = p1.where("kind = 'S'").select("key", "chunk", "s_end")
    several = summaries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    known = summaries.join(several, "key", "left_semi").join(entered, ["key", "chunk"], "left").withColumn("entered", F.coalesce("entered", F.array().cast("array<int>")))
    routes = known.groupBy("key").applyInPandas(_make_routes(sm), "key string, chunk long, end_state int, later_chunk long, later_state int")
    rows = p1.where("kind = 'I'").select("key", "chunk", "end_state", sm.target.id).join(routes, ["key", "chunk", "end_state"])
    rows = rows.select("key", F.col("later_chunk").alias("chunk"), F.col("later_state").alias("end_state"), sm.target.id)
    return own.unionByName(rows.join(entering, ["key", "chunk", "end_state"]).select(*columns))


def _compose_schema(sm: StateMachine) -> T.StructType:
    return T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("chunk", T.LongType()),
            T.StructField("cnt_in", T.ArrayType(T.LongType())),
            T.StructField("suf_end", T.ArrayType(T.IntegerType())),
            T.StructField("suf_has", T.ArrayType(T.BooleanType())),
            T.StructField("suf_val", T.ArrayType(T.StringType())),
        ]
    )


def _make_compose(sm: StateMachine):
    S, C = sm.n_states, len(sm.tracked)

    def compose(summ: pd.DataFrame) -> pd.DataFrame:
        if len(summ) == 0:
            return pd.DataFrame(columns=["key", "chunk", "cnt_in", "suf_end", "suf_has", "suf_val"])
        summ = summ.sort_values("chunk")
        key = summ["key"].iloc[0]
        K = len(summ)
        ends = np.stack([np.asarray(x, np.int64) for x in summ["s_end"]])
        has = np.stack([np.asarray(x, bool).reshape(S, C) for x in summ["s_has"]])
        vals = np.stack([np.asarray(x, object).reshape(S, C) for x in summ["s_val"]])
        cnt_end = np.stack([np.asarray(x, np.int64) for x in summ["s_cnt"]])
        first_base = summ["base_cnt"].iloc[0]
        base_cnt = np.zeros(S, np.int64) if first_base is None else np.asarray(first_base, np.int64)
        cnt_in = np.zeros((K, S), np.int64)
        cnt_in[0] = base_cnt
        for b in range(K - 1):
            cnt_in[b + 1] = np.bincount(ends[b], weights=cnt_in[b], minlength=S).astype(np.int64)
            cnt_in[b + 1] += cnt_end[b]
        suf_end = np.zeros((K + 1, S), np.int64)
        suf_has = np.zeros((K + 1, S, C), bool)
        suf_val = np.full((K + 1, S, C), None, object)
        # row b+1 of the suffix arrays is "everything after chunk b"; row 0 is everything
        suf_end[K] = np.arange(S)
        for b in range(K - 1, -1, -1):
            mid = ends[b]
            suf_end[b] = suf_end[b + 1][mid]
            h2 = suf_has[b + 1][mid]
            v2 = suf_val[b + 1][mid]
            suf_has[b] = h2 | has[b]
            suf_val[b] = np.where(h2, v2, vals[b])
        chunks = summ["chunk"].to_numpy(np.int64)
        out_chunks = np.concatenate([[-1], chunks])
        out_cnt = np.concatenate([[base_cnt], cnt_in])
        # chunk -1 (existing rows) sees everything; chunk b sees what follows it
        rows_end = np.concatenate([[suf_end[0]], suf_end[1:]])
        rows_has = np.concatenate([[suf_has[0]], suf_has[1:]])
        rows_val = np.concatenate([[suf_val[0]], suf_val[1:]])
        return pd.DataFrame(
            {
                "key": [key] * (K + 1),
                "chunk": out_chunks,
                "cnt_in": list(out_cnt),
                "suf_end": list(rows_end.astype(np.int32)),
                "suf_has": list(rows_has.reshape(K + 1, -1)),
                "suf_val": list(rows_val.reshape(K + 1, -1)),
            }
        )

    return compose


@dataclass
class FoldResult:
    inserted: DataFrame  # final rows of applied inserts
    existing: DataFrame | None  # final rows of the base table
    updates: DataFrame  # one row per applied update with rows_matched
    steps: DataFrame | None = None  # one row per inserted row and update that matched it


def apply_ordered_changes(
    changes: DataFrame,
    sm: StateMachine,
    base: DataFrame | None = None,
    n_partitions: int | None = None,
    steps: bool = False,
) -> FoldResult:
    """Apply an ordered change log to a target table; see the module docstring.

    ``changes`` has ``key, msg_seq, pass_no, case_no, is_insert, upd, s0`` plus
    the target's columns as text (insert values, or an update's set values) and
    any extra columns to carry along.  ``base`` holds the existing rows (the
    target's columns with ``id``), ordered before every change.  ``steps`` asks for
    every update of every inserted row, with the row's id in place of the update's.
    """
    spark = changes.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_package_shipped(spark)
    S, C = sm.n_states, len(sm.tracked)
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_cols = changes.columns
    # the range partitioner samples its input before shuffling it; keep the log
    # so the sample and the shuffle read it once (spills to disk when large)
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = changes.repartitionByRange(n, "key", "msg_seq", "pass_no", "case_no").sortWithinPartitions(
        "key", "msg_seq", "pass_no", "case_no"
    )
    schema = _pass1_schema(changes.schema, sm)
    p1 = ranged.mapInArrow(_make_pass1(sm, schema, steps), schema)
    # a reliable checkpoint fixes the chunk numbering and survives executor loss
    p1 = p1.checkpoint(eager=True)
    changes.unpersist()

    summaries = p1.where("kind = 'S'").selectExpr("key", "chunk", "s_end", "s_has", "s_val", "s_cnt")
    key = sm.target.key
    if base is not None:
        state0 = sm.state_sql({g: f"CAST({g} AS STRING)" for g in sm.guard_cols})
        base_state = base.selectExpr("*", f"{state0} AS s0")
        # guard-state counts of existing rows per key; partial aggregation first
        counts = ", ".join(f"count(CASE WHEN s0 = {st} THEN 1 END)" for st in range(S))
        base_counts = base_state.groupBy(F.col(key).alias("key")).agg(F.expr(f"array({counts})").alias("base_cnt"))
        summaries = summaries.join(base_counts, "key", "left")
    else:
        base_state = None
        summaries = summaries.selectExpr("*", "CAST(NULL AS ARRAY<BIGINT>) AS base_cnt")
    # A key spans several chunks only where a range boundary cuts it: at most one
    # key per boundary.  Only those keys need the sequential composition.
    spans = summaries.groupBy("key").agg(F.expr("count(1) AS _chunks"))
    multi = spans.where("_chunks > 1").select("key")
    composed_multi = (
        summaries.join(multi, "key", "left_semi")
        .groupBy("key")
        .applyInPandas(_make_compose(sm), _compose_schema(sm))
    )
    single = summaries.join(multi, "key", "left_anti")
    no_suffix = single.selectExpr(
        "key",
        "chunk",
        "base_cnt AS cnt_in",
        "CAST(NULL AS ARRAY<INT>) AS suf_end",
        "CAST(NULL AS ARRAY<BOOLEAN>) AS suf_has",
        "CAST(NULL AS ARRAY<STRING>) AS suf_val",
    )
    whole = single.selectExpr(
        "key",
        "CAST(-1 AS BIGINT) AS chunk",
        "CAST(NULL AS ARRAY<BIGINT>) AS cnt_in",
        "s_end AS suf_end",
        "s_has AS suf_has",
        "s_val AS suf_val",
    )
    composed = composed_multi.unionByName(no_suffix).unionByName(whole)

    def finals(state_in: str, own_has, own_val) -> list[str]:
        """Final target columns: ``state_in`` is the state entering what follows
        (the suffix summary in ``suf_*``); tracked columns take the suffix's last
        assignment, else the chunk-local one, else the row's own value."""
        state = f"coalesce(get(suf_end, {state_in}), {state_in})"
        out = []
        for col in sm.target.column_names:
            if col in sm.guard_cols:
                out.append(f"{sm.guard_sql(col, state, f'CAST({col} AS STRING)')} AS {col}")
            elif col in sm.tracked:
                k = sm.tracked.index(col)
                pos = f"{state_in} * {C} + {k}"
                expr = f"CASE WHEN coalesce(get(suf_has, {pos}), false) THEN get(suf_val, {pos})"
                if own_has is not None:
                    expr += f" WHEN {own_has(col)} THEN {own_val(col)}"
                out.append(f"{expr} ELSE {col} END AS {col}")
            else:
                out.append(col)
        return out

    extra = [c for c in in_cols if c not in sm.target.column_names and c not in CHANGE_COLUMNS]
    # inserted rows: chunk-local result, then everything after the chunk
    ins = p1.where("kind = 'I'").join(composed, ["key", "chunk"], "left")
    inserted = ins.selectExpr(
        "key", "msg_seq", "pass_no", "case_no", *extra,
        *finals("end_state", lambda c: f"_has_{c}", lambda c: f"_val_{c}"),
    )

    existing = None
    if base_state is not None:
        full = composed.where("chunk = -1").selectExpr("key AS _k", "suf_end", "suf_has", "suf_val")
        b = base_state.join(full, base_state[key] == full["_k"], "left")
        existing = b.selectExpr(sm.target.id, *finals("s0", None, None))

    upd = p1.where("kind = 'U'").join(composed, ["key", "chunk"], "left")
    # rows matched = chunk-local rows + rows entering the chunk in a hit state
    hits = (
        f"aggregate(sequence(0, {S - 1}), CAST(0 AS BIGINT), (acc, st) -> acc + "
        f"CASE WHEN get(hits, CAST(st DIV 64 AS INT)) & shiftleft(CAST(1 AS BIGINT), st % 64) <> 0 THEN coalesce(get(cnt_in, st), 0) ELSE 0 END)"
    )
    updates = upd.selectExpr(
        "key", "msg_seq", "pass_no", "case_no", *extra, *sm.tracked,
        f"matched_in + {hits} AS rows_matched",
    )
    return FoldResult(inserted, existing, updates, _row_steps(p1, sm, in_cols) if steps else None)
