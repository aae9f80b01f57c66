"""Kafka forms of the topic readers and writers.

In production the feeds are Kafka topics of unkeyed JSON messages.  These
functions read a topic as a stream with the feed's explicit schema (the
message's partition and offset stand in for ``msg_id`` and the broker timestamp for
``arrival_ts``) and publish rows as JSON values.  They need the
spark-sql-kafka connector on the classpath; the jobs themselves only see
DataFrames with the feed's columns, so the same loads run on topic dumps
(Parquet) and on live topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.sources.tables import SCHEMAS


def kafka_feed(spark: SparkSession, servers: str, topic: str, feed: str,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None
               ) -> DataFrame:
    """Stream one Kafka topic as rows of ``feed``'s schema.

    New consumers start from the latest offset when none is checkpointed;
    offsets are kept in the query's checkpoint, not committed to Kafka.
    """
    payload = T.StructType([f for f in SCHEMAS[feed].fields
                            if f.name not in ("msg_id", "arrival_ts")])
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    # offsets count within a partition only
    message_id = F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset"))
    parsed = raw.select(message_id.alias("msg_id"), F.col("timestamp").alias("arrival_ts"),
                        F.from_json(F.col("value").cast("string"), payload).alias("v"))
    return parsed.select("msg_id", "arrival_ts",
                         *[F.col(f"v.{f.name}").alias(f.name) for f in payload.fields])


def publish(df: DataFrame, servers: str, topic: Column | str, value: Column | str,
            checkpoint: str | None = None):
    """Write each row's ``value`` (a JSON string) to a Kafka topic, unkeyed.

    ``topic`` may be a column, routing rows to several topics.  A streaming
    DataFrame needs a ``checkpoint`` folder; a batch DataFrame is written
    once.
    """
    out = df.select(
        (F.col(topic) if isinstance(topic, str) and topic in df.columns else
         (topic if isinstance(topic, Column) else F.lit(topic))).alias("topic"),
        (F.col(value) if isinstance(value, str) else value).alias("value"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
