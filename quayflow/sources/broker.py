"""Broker messages: the table (or stream) of records as consumed from the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayflow.functions.text import clean_text, type_of_raw

EDI_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MAIN_TOPIC = "edi.vessel.main"
MISC_TOPIC = "edi.vessel.misc"


def read_broker_table(spark: SparkSession, path: str) -> DataFrame:
    """Broker records stored as Parquet, read with their declared schema."""
    return spark.read.schema(EDI_MESSAGES_SCHEMA).parquet(path)


def stream_broker_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """The same records as a file stream: every new Parquet file is new records."""
    return stream_table(spark, path, EDI_MESSAGES_SCHEMA, max_files_per_trigger)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A Parquet table as a file stream.

    ``path`` is the folder the table's files land in; a single file is streamed
    through its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str = f"{MAIN_TOPIC},{MISC_TOPIC}"
) -> DataFrame:
    """Subscribe to the broker topics; needs the Spark Kafka connector on the classpath.

    The record value becomes ``raw``; ``(topic, partition, offset)`` is kept so a
    sequence can be derived, and the producer key is dropped.
    """
    src = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )
    return broker_records_as_messages(src, topics.split(","))


# Bits of the derived sequence given to the broker offset; the topic and the
# partition number fill the bits above it.
OFFSET_BITS = 40
PARTITION_BITS = 16


def broker_records_as_messages(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Kafka-shaped records (``topic, partition, offset, value, timestamp``) to
    broker messages.

    ``msg_seq`` packs (topic index, partition, offset) into one sortable BIGINT,
    so it is unique and keeps the order within each topic partition; producers
    key a vessel's records to one partition, which is the order the rules need.
    The record value becomes ``raw``; the producer key is dropped."""
    topics = topics or [MAIN_TOPIC, MISC_TOPIC]
    topic_ix = F.array_position(F.array(*[F.lit(t) for t in topics]), F.col("topic")).cast("long")
    # an unlisted topic would share its numbers with the others
    topic_ix = F.when(topic_ix > 0, topic_ix).otherwise(F.raise_error(F.lit("a record's topic is not listed")).cast("long"))
    seq = (
        F.shiftleft(topic_ix, OFFSET_BITS + PARTITION_BITS)
        + F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS)
        + F.col("offset").cast("long")
    )
    return records.select(
        seq.alias("msg_seq"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").cast("string").alias("raw"),
        F.col("timestamp").alias("received_at"),
    )


def source_messages(broker: DataFrame) -> DataFrame:
    """Records as delivered: the value as text with its sequence; key and position dropped."""
    return broker.select("msg_seq", "raw")


def distinct_messages(broker: DataFrame, types: list[str] | None = None) -> DataFrame:
    """One row per ``msg_seq`` (redelivered copies count once), with the cleaned
    text and the type code.

    Copies of a record are identical, so any copy may stand for the group.  The
    de-duplication is an aggregate with a map-side partial step: however many
    copies one record has, each map task forwards at most one.  ``types`` keeps
    messages of these types only; since copies agree, filtering before the shuffle
    gives the same rows and shuffles only those kept.
    """
    if types is not None:
        broker = broker.where(type_of_raw("raw").isin(types))
    deduped = broker.dropDuplicates(["msg_seq"])
    return add_text_columns(deduped)


def add_text_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("text", clean_text("raw")).withColumn("msg_type", type_of_raw("raw"))
