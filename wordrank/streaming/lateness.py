"""How many rows of each hour come in time, and how many after the watermark has closed it.

Spark moves its own watermark between micro-batches, so which rows are late depends
on where these begin. Here the watermark follows the arrival times: a row meets the
latest ``written_at`` of all rows that arrived before it, less the allowed lateness.
Rows that arrive at the same time don't affect each other, even in different batches.

The stream carries this from batch to batch as two rows: the latest ``written_at`` before
the last arrival time, and up to it. Each batch writes its counts and these
rows to folders of its own, and a batch that is run again replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordrank.functions.time_buckets import utc_hour
from wordrank.streaming.jobs import DEFAULT_TRIGGER
from wordrank.streaming.tables import read_last_batch, read_log, write_batch


def hour_end() -> Column:
    return F.col("window_start") + F.expr("INTERVAL 1 HOUR")


def latest_before(arrivals: DataFrame) -> DataFrame:
    """``[arrived_at, before]``: for each arrival time, the latest ``written_at`` (column ``latest``) of all earlier ones.

    The latest of each minute is found first. Only these, one row a minute, are ordered in
    one task; arrival times are ordered within their minute.
    """
    timed = arrivals.groupBy("arrived_at").agg(F.max("latest").alias("latest")).withColumn("minute", F.date_trunc("minute", "arrived_at"))
    minutes = timed.groupBy("minute").agg(F.max("latest").alias("latest"))
    earlier = (Window.unboundedPreceding, -1)
    minutes = minutes.select("minute", F.max("latest").over(Window.orderBy("minute").rowsBetween(*earlier)).alias("minutes_before"))
    within = F.max("latest").over(Window.partitionBy("minute").orderBy("arrived_at").rowsBetween(*earlier))
    timed = timed.withColumn("within", within).join(minutes, "minute")
    return timed.select("arrived_at", F.greatest("within", "minutes_before").alias("before"))


def start_lateness_report(
    lines: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Count rows in time and late rows per UTC hour of ``written_at``, for ``read_lateness_report``.

    No batch may hold a row that arrived before one of an earlier batch. All rows count, also repeated ones.
    """
    spark, allowed = lines.sparkSession, F.expr(f"INTERVAL {lateness}")

    def count(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("arrived_at", utc_hour("written_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"), F.max("written_at").alias("latest")
        )
        # Read back what was written: using the batch itself again would repeat the counting.
        hours = write_batch(hours, f"{table}/arrivals", batch_id)
        arrivals = hours.select("arrived_at", "latest")
        carried = read_last_batch(spark, f"{table}/carried", before=batch_id)
        if carried is not None:
            arrivals = arrivals.unionByName(carried.select("arrived_at", "latest"))
        met = hours.join(latest_before(arrivals), "arrived_at")
        late = F.coalesce(hour_end() <= F.col("before") - allowed, F.lit(False))
        counts = met.groupBy("window_start").agg(
            F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("kept_rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows")
        )
        write_batch(counts, f"{table}/counts", batch_id)
        last = arrivals.agg(F.max("arrived_at").alias("last"))
        both = arrivals.crossJoin(F.broadcast(last)).groupBy((F.col("arrived_at") == F.col("last")).alias("is_last"))
        write_batch(both.agg(F.max("arrived_at").alias("arrived_at"), F.max("latest").alias("latest")), f"{table}/carried", batch_id)

    query = lines.select("arrived_at", "written_at").writeStream.queryName("lateness_report").foreachBatch(count)
    return query.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_lateness_report(spark: SparkSession, table: str, lateness: str = "2 hours") -> DataFrame:
    """``[window_start, kept_rows, late_rows]`` of the hours that the watermark has closed by now."""
    counts = read_log(spark, f"{table}/counts").groupBy("window_start").agg(
        F.sum("kept_rows").alias("kept_rows"), F.sum("late_rows").alias("late_rows")
    )
    latest = read_last_batch(spark, f"{table}/carried").agg(F.max("latest").alias("latest"))
    closed = hour_end() <= F.col("latest") - F.expr(f"INTERVAL {lateness}")
    # One row is broadcast.
    return counts.join(F.broadcast(latest), closed).select("window_start", "kept_rows", "late_rows")
