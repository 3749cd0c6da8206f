"""The corpus jobs by name: each reads the tables in a folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm import alignment, bpe, decontaminate, language, lines, pages, passages, secrets, simhash, toxicity, word_passages

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and its lines' classes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return lines.without_repeated(lines.repeated_lines(docs)).withColumn("n_removed", F.size("repeated"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return pages.extract(table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of the corpus."""
    return passages.passage_report(table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, with the trees learned outside the held-out part."""
    return language.document_languages(table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    return decontaminate.contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents; the vocabulary lies in ``TOKENIZER_DIR``."""
    return bpe.token_digests(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, told apart by how widely they are copied."""
    return secrets.secret_report(table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, with labels learned outside the held-out part."""
    return toxicity.document_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers cut every document; their files lie in ``TOKENIZER_DIR``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL))
    return alignment.alignment_digests(table(spark, sf_dir, "documents"), *files)


def document_word_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat longer passages of the corpus."""
    return word_passages.passage_report(table(spark, sf_dir, "documents"))
