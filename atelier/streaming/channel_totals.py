"""Channel and campaign totals kept current while order lines arrive as a stream.

Order lines stream in as files; orders are a static table joined to every micro-batch.
The running aggregate lives in Spark's state store (one row per channel and campaign)
and no line is dropped for arriving late, since there is no watermark. Each micro-batch
writes the complete current table as a new version, and the checkpoint makes a restart
resume after the last committed batch without counting a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atelier.plans.facts import money, with_line_money
from atelier.sources.staging import PURCHASE_LINES, raw_schema, type_table
from atelier.streaming.snapshots import read_latest, write_version

RESULT_SCHEMA = "channel string, campaign string, revenue decimal(38,2), total_items bigint"


def channel_campaign_totals_stream(lines_stream: DataFrame, purchases: DataFrame) -> DataFrame:
    """Streaming aggregate of valid lines joined to typed static orders on sale_id."""
    lines = with_line_money(type_table(PURCHASE_LINES, lines_stream))
    joined = lines.join(purchases.select("sale_id", "channel", "campaign"), "sale_id")
    return joined.groupBy("channel", "campaign").agg(
        money(F.sum("net")).alias("revenue"), F.sum("quantity").cast("bigint").alias("total_items")
    )


def start_channel_campaign_totals(
    spark: SparkSession,
    lines_dir: str,
    purchases: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet line files in ``lines_dir``; versions go to ``out_root``."""
    reader = spark.readStream.schema(raw_schema(PURCHASE_LINES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = channel_campaign_totals_stream(reader.parquet(lines_dir), purchases)
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch: write_version(df, out_root, batch))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest committed totals table."""
    return read_latest(spark, out_root, schema=RESULT_SCHEMA)
