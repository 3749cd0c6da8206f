"""From raw documents to tokens: filter, deduplicate, decontaminate and encode.

Each stage takes all documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm import bpe, decontaminate, lines, simhash, toxicity
from quayflow.llm.jobs import BYTE_VOCABULARY, table
from quayflow.session import work_dir

OTHERS = "others"


def wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, whatever their names."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias(OTHERS))


def unwrapped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col(name if name in ("doc_id", "text") else f"{OTHERS}.`{name}`").alias(name) for name in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity reaches the threshold."""
    scorer = toxicity.train(docs, table(spark, sf_dir, "labels"))
    scored = toxicity.score(wrapped(docs).select(F.struct("*").alias("doc"), "text"), scorer, id_col="doc")
    return unwrapped(scored.where(F.col("score") < toxicity.THRESHOLD).select("doc.*"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out of documents that repeat an earlier one; all documents stay."""
    shorter = unwrapped(lines.without_repeated(lines.repeated_lines(wrapped(docs))), docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else shorter


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    Ids may be null or shared by different documents, so a document is known by its id
    and its text.  One with an id goes before those without.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    rows = wrapped(docs).withColumn("key", key)
    groups = simhash.near_duplicates(rows, id_col="key")
    kept = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return unwrapped(rows.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which benchmark passages make up too much."""
    rows = wrapped(docs).select(F.struct("doc_id", OTHERS).alias("doc"), "text")
    found = decontaminate.find_passages(rows, table(spark, sf_dir, "benchmark"), id_col="doc")
    return unwrapped(found.where(~F.col("contaminated")).select("doc.*", "text"), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the ``text`` decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    return bpe.encode_and_decode(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
