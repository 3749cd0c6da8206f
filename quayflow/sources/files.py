"""Drop-folder sources: one message per file, GBK encoded.

A folder listing is a ``binaryFile``-shaped table: ``path, modification_time,
length, content``.  Decoding stays in the JVM: ``decode(content, 'GBK')`` with
malformed input replaced, then a round trip (``encode`` back must give the
same bytes) tells valid files from undecodable ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayflow.functions.text import clean_text

FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def enable_gbk(spark: SparkSession) -> None:
    """GBK is outside Spark's default charset list; allow the JVM's charsets and
    replace malformed input instead of failing (validity is checked by round trip)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a live folder of message files (no recursion into subfolders)."""
    return _as_listing(spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder))


def _as_listing(files: DataFrame) -> DataFrame:
    return files.select(
        # the reader gives file:/..., a listing plain paths
        F.regexp_replace("path", "^file:/+", "/").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def stream_drop_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of message files, which need not exist yet; the rows are as a listing's."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, name = folder.rstrip("/").rsplit("/", 1)
    # Braces make the path a pattern, and a pattern may match nothing.
    return _as_listing(reader.load(f"{parent}/{{{name}}}"))


def decode_gbk(files: DataFrame) -> DataFrame:
    """Add ``text`` (decoded, line breaks kept; NULL when not valid GBK) and ``valid``."""
    enable_gbk(files.sparkSession)
    decoded = F.decode(F.col("content"), "GBK")
    ok = F.encode(decoded, "GBK") == F.col("content")
    return files.withColumn("valid", F.coalesce(ok, F.lit(False))).withColumn(
        "text", F.when(F.col("valid"), decoded)
    )


def file_name(path_col: str = "path"):
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def parent_folder(path_col: str = "path"):
    return F.regexp_replace(F.col(path_col), "/[^/]*$", "")


def files_in_folder(files: DataFrame, folder: str) -> DataFrame:
    """Files directly in ``folder``; files in its subfolders are skipped."""
    folder = folder.rstrip("/")
    return files.where(parent_folder() == F.lit(folder))


def message_files(files: DataFrame, folder: str, first: int = 1) -> DataFrame:
    """One message per file directly in ``folder``: ``msg_seq`` ranks files by name
    from ``first``, ``raw`` is the decoded text without CR and LF (NULL if undecodable)."""
    from quayflow.operators.ids import dense_ids, string_splits

    f = decode_gbk(files_in_folder(files, folder)).withColumn("file_name", file_name())
    splits = string_splits(f, "file_name", int(f.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = dense_ids(f, ["file_name"], splits, first, "msg_seq")
    return ranked.select(
        "msg_seq",
        "file_name",
        clean_text(F.col("text")).alias("raw"),
        "valid",
        F.col("modification_time").alias("received_at"),
    )
