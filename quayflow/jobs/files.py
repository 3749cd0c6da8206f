"""Drop-folder jobs: decode GBK message files and load them like broker messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.plans.pipeline import PORT_CALLS, Pipeline, table_path
from quayflow.plans.rules import load_rules
from quayflow.session import work_dir
from quayflow.sources.files import FILE_LISTING_SCHEMA, decode_gbk, message_files

INBOX = "/edi/inbox"


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FILE_LISTING_SCHEMA).parquet(table_path(data_dir, "message_files"))


def source_gbk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file decoded from GBK, line breaks kept; undecodable files marked."""
    d = decode_gbk(read_file_listing(spark, data_dir))
    return d.select("path", "text", "valid", F.length("text").alias("n_chars"))


def source_message_files(spark: SparkSession, data_dir: str, folder: str = INBOX) -> DataFrame:
    """One message per file directly in the folder, ranked by file name."""
    return message_files(read_file_listing(spark, data_dir), folder).select("msg_seq", "file_name", "raw")


def file_drop_pipeline(spark: SparkSession, files: DataFrame, rules, folder: str = INBOX) -> tuple[Pipeline, DataFrame]:
    """The message pipeline over a drop folder; also returns the decode rejects."""
    msgs = message_files(files, folder)
    decoded = msgs.where("valid").select("msg_seq", "raw", "received_at")
    bad = msgs.where(~F.col("valid")).select(
        "msg_seq",
        F.lit(None).cast("int").alias("pass_no"),
        F.lit(None).cast("int").alias("case_no"),
        F.lit("decode").alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
    pl = Pipeline(spark, decoded, rules.restrict(rules.types_for_target(PORT_CALLS)))
    return pl, bad


def file_drop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder into port_calls, message_archive and rejects; return port_calls."""
    rules = load_rules(spark, table_path(data_dir, "rule_files"))
    pl, bad = file_drop_pipeline(spark, read_file_listing(spark, data_dir), rules)
    out = work_dir(spark, "file_drop_load")
    pl.share_extraction()
    pc_path = os.path.join(out, "port_calls")
    pl.port_calls().write.mode("overwrite").parquet(pc_path)
    pl.archive().write.mode("overwrite").parquet(os.path.join(out, "message_archive"))
    pl.rejects().unionByName(bad).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    pl.release()
    return spark.read.parquet(pc_path)
