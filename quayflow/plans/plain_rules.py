"""Plain rule files: a folder of JSON files that say only what to extract and log.

A file holds the passes of one message type, whose six-character code ends the file's
name (``cFTVD7D.json``).  A pass has ``records``, ``cells``, ``factors`` and ``cases``, a
case ``value``, ``sql`` and ``vs``.  Widths and target tables aren't declared: a pass
expects as many fields as the type's first message has.  Rules stay rows of a table that
is joined to the messages, so there may be any number of files and cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.text import INTEGER_PATTERN, TYPE_LENGTH, doubled_quotes, record_fields, record_tag, split_records
from quayflow.plans.extract import render_statement
from quayflow.sources.broker import add_text_columns

PASSES_JSON = (
    "array<struct<records: array<string>, cells: array<int>, factors: array<int>, "
    "cases: array<struct<value: bigint, sql: string, vs: array<int>>>>>"
)


def read_plain_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pass of every ``.json`` file in the folder.

    Passes and cases are numbered by their position from 1.  A file that isn't valid JSON
    fails the read."""
    files = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    msg_type = F.substring(F.regexp_replace("_metadata.file_name", r"\.json\z", ""), -TYPE_LENGTH, TYPE_LENGTH)
    passes = files.select(msg_type.alias("msg_type"), F.posexplode(F.from_json("value", PASSES_JSON, {"mode": "FAILFAST"})).alias("pos", "p"))
    return passes.selectExpr(
        "msg_type",
        "pos + 1 AS pass_no",
        "p.records AS tags",
        "p.cells AS positions",
        "coalesce(p.factors, array()) AS factors",
        "transform(p.cases, (c, i) -> struct(i + 1 AS case_no, c.value, c.sql, c.vs)) AS cases",
    )


def _fields() -> Column:
    """The fields of a message's records that the pass beside it names, end to end."""
    kept = F.filter(split_records("text"), lambda r: F.array_contains("tags", record_tag(r)))
    return F.flatten(F.transform(kept, record_fields))


def with_widths(rules: DataFrame, messages: DataFrame) -> DataFrame:
    """The passes with the ``width`` that the type's message of the lowest ``msg_seq`` has.

    Passes of types without messages are left out."""
    first = messages.groupBy("msg_type").agg(F.min_by("text", "msg_seq").alias("text"))
    return rules.join(first, "msg_type").withColumn("width", F.size(_fields())).drop("text")


def logged_statements(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per case that a message fires, with its statement's text.

    A message gives none in a pass if its width differs, if its key is no integer or has no
    case, or if the pass asks for cells beyond the width."""
    rows = messages.join(rules.where("NOT exists(positions, i -> i NOT BETWEEN 0 AND width)"), "msg_type")
    # As a generated column, the fields are cut once, not for every cell that is read from them.
    rows = rows.withColumn("fields", F.explode(F.array(_fields()))).where(F.size("fields") == F.col("width"))
    # The position after the last field holds the whole message.
    cells = F.transform("positions", lambda i: F.when(i == F.col("width"), doubled_quotes("text")).otherwise(F.get("fields", i)))
    rows = rows.select("msg_seq", "msg_type", "pass_no", "factors", "cases", cells.alias("cells"))
    # A factor without a cell makes the key no integer.
    key = "array_join(transform(factors, i -> get(cells, i)), '', '?')"
    rows = rows.selectExpr("*", f"CASE WHEN {key} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({key} AS BIGINT) END AS key")
    fired = rows.selectExpr("*", "explode(filter(cases, c -> size(factors) = 0 OR c.value = key)) AS c")
    statement = render_statement(F.col("c.sql"), F.transform("c.vs", lambda i: F.get("cells", i)))
    return fired.select("msg_seq", "msg_type", "pass_no", F.col("c.case_no").alias("case_no"), statement.alias("statement"))


def log_statements(broker: DataFrame, folder: str, out: str) -> DataFrame:
    """Run a folder's rule files over all broker records and write the statements they give.

    Nothing is executed.  The log goes to ``statements`` in the folder ``out``, and the passes
    with their widths to ``passes``: once written, Spark knows their size and sends them to
    the messages if they are small."""
    spark = broker.sparkSession
    rules = read_plain_rules(spark, folder)
    # Copies of a record are equal, so other types can go before copies are dropped.
    messages = add_text_columns(broker).join(rules.select("msg_type").distinct(), "msg_type", "left_semi")
    with_widths(rules, messages).write.parquet(f"{out}/passes")
    once = messages.select("msg_seq", "msg_type", "text").dropDuplicates(["msg_seq"])
    logged_statements(once, spark.read.parquet(f"{out}/passes")).write.parquet(f"{out}/statements")
    return spark.read.parquet(f"{out}/statements")
