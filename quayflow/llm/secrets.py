"""Secrets in documents, told apart by who else has the same value.

Candidates are found by pattern.  Their hashed values are counted over the whole
corpus: in how many repositories and with how many owners each occurs.  A value that
several owners have is a copied example; one that stays with its owner looks live.
Long mixed tokens without a telling name or form are reported only if they look live.

Everything runs on built-in SQL functions, and only hashes of candidates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.session import ensure_checkpoint_dir

#: Kind: pattern, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
    "bare": ("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: A value of this many owners is an example.
EXAMPLE_OWNERS = 3
#: A bare token needs a digit, a capital, a small letter and so many different characters.
BARE_CHARACTERS = 12


def matches(text: str, kind: str) -> Column:
    """All matches of a kind, leftmost first and without overlap, with positions in code points."""
    pattern, group, least = PATTERNS[kind]
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    span = "struct<kind:string,start:int,end:int,value:string>"
    number = list(PATTERNS).index(kind)
    return F.expr(f"""
        if({text} rlike {quoted},
            aggregate(
                zip_with(split({text}, {quoted}, -1),
                    zip_with(regexp_extract_all({text}, {quoted}, 0), regexp_extract_all({text}, {quoted}, {group}), (whole, value) -> struct(whole, value)),
                    (gap, found) -> struct(gap as gap, found.whole as whole, found.value as value)),
                named_struct('at', 0, 'spans', cast(array() as array<{span}>)),
                (done, x) -> named_struct(
                    'at', done.at + length(x.gap) + coalesce(length(x.whole), 0),
                    'spans', if(length(x.value) >= {least},
                        concat(done.spans, array(named_struct('kind', '{kind}', 'start', done.at + length(x.gap), 'end', done.at + length(x.gap) + length(x.whole), 'value', x.value))),
                        done.spans)),
                done -> done.spans),
            cast(array() as array<{span}>))
    """).alias(f"kind_{number}")


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """Every row with a number, and the candidates in its text in order."""
    texts = docs.select(F.col(id_col).alias("repository"), F.col(owner_col).cast("string").alias("owner"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = texts.select("repository", "owner", *(matches("text", kind) for kind in PATTERNS))
    base = F.concat(*(f"kind_{i}" for i in range(len(BASE))))
    bare = F.expr(f"""filter(kind_{len(BASE)}, b -> b.value rlike '[0-9]' and b.value rlike '[A-Z]' and b.value rlike '[a-z]'
        and size(array_distinct(split(b.value, ''))) >= {BARE_CHARACTERS} and not exists(base, x -> x.start < b.end and b.start < x.end))""")
    kinds = "array('" + "', '".join(PATTERNS) + "')"
    place = f"(a, b) -> if(a.start != b.start, a.start - b.start, cast(array_position({kinds}, a.kind) - array_position({kinds}, b.kind) as int))"
    spans = found.withColumn("base", base).select("repository", "owner", F.concat("base", bare).alias("spans"))
    return spans.select(
        F.monotonically_increasing_id().alias("row"),
        "repository",
        "owner",
        F.expr(f"transform(array_sort(spans, {place}), s -> struct(s.kind as kind, s.start as start, s.end as end, xxhash64(s.value) as value))").alias("spans"),
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets in every row, each judged by its spread over the corpus.

    Returns ``id_col`` and ``secrets``: an array, ordered by position, of kind, start,
    end (code points, end exclusive), ``repositories``, ``owners`` and ``live``.  Each
    document counts as a repository.  Unknown owners count as one owner; a null or
    empty text has no secrets.  Repeated rows are reported each, but counted once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = candidates(docs, id_col, text_col, owner_col).checkpoint()
    each = rows.where(F.size("spans") > 0).select("row", "repository", F.coalesce("owner", F.lit("")).alias("owner"), F.inline("spans"))
    by_owner = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("one").alias("n"))
    spread = by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("owner").alias("owners"))
    judged = each.drop("owner", "repository").join(spread, "value").withColumn("live", F.col("owners") < example_owners)
    kept = judged.where(F.col("kind").isin(*BASE) | F.col("live"))
    secret = F.struct("start", F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).alias("place"), "kind", "end", "repositories", "owners", "live")
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    listed = rows.select("row", F.col("repository").alias("id")).join(lists, "row", "left")
    none = lists.schema["secrets"].dataType.simpleString()
    return listed.select(F.col("id").alias(id_col), F.coalesce("secrets", F.expr(f"cast(array() as {none})")).alias("secrets"))


def written(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of secrets per document, and how many look live."""
    secrets = F.col("secrets")
    of_kind = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(written(F.filter(secrets, lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        written(secrets).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(secrets, lambda s: ~s["live"])).cast("long").alias("n_example"),
    )
