"""Users' visits kept current while their events arrive as a stream, late events included.

A visit is a run of one user's events, each at most a gap after the one before. Spark's session
windows merge visits when a late event closes the pause between them. There is no watermark,
so no event is too late. A visit's state holds the ids of its events, so an event sent again is
not counted twice. Each micro-batch writes the complete current table as a new version, and
after a restart the checkpoint makes the stream go on after the last finished batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atelier.streaming.snapshots import read_latest, write_version

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint"
RESULT_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
GAP = timedelta(minutes=30)


def user_sessions(events: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """One row per user and visit, from a table or a stream: times of its first and last event, and its events.

    ``events`` counts distinct event ids. Rows without a user or time are left out.
    """
    known = events.where("user_id is not null and ts is not null")
    window = F.session_window("ts", f"{int(gap.total_seconds() * 1000)} milliseconds")
    return known.groupBy("user_id", window).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.collect_set("event_id").alias("ids")
    ).select("user_id", "session_start", "session_end", F.size("ids").cast("bigint").alias("events"))


def start_user_sessions(
    spark: SparkSession,
    events_dir: str,
    out_root: str,
    checkpoint: str,
    gap: timedelta = GAP,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet event files; versions of the table go to ``out_root``."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sessions = user_sessions(reader.parquet(events_dir), gap)
    writer = (
        sessions.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_version(batch, out_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest finished version of the visits."""
    return read_latest(spark, out_root, RESULT_SCHEMA)


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, event_id, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, ts, event_id,
             SUM(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(DISTINCT event_id) AS events
FROM s GROUP BY user_id, session
"""
