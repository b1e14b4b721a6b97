"""Streaming jobs over raw readings: ingestion, hourly monitoring and job ID reuse detection.

Neither these nor the other streams set a watermark, so late-arriving readings are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.functions.numbers import finite_or_null
from jobaugur.functions.timestamps import hour_of
from jobaugur.operators.keys import start_ranges, with_span
from jobaugur.reporting import log
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.streaming.runner import StreamRunner, deduplicate_stream


def ingest(runner: StreamRunner, readings_df: DataFrame) -> DataFrame:
    """Append all readings to the ``readings`` table, partitioned by segment, and return the table.

    The file sink's metadata log guarantees exactly-once output across restarts.
    """
    path = runner.path("readings")
    runner.run(
        readings_df.writeStream.format("parquet")
        .partitionBy("segment")
        .option("path", path)
    )
    return runner.spark.read.schema(readings_df.schema).parquet(path)


def track_hours(runner: StreamRunner, readings_df: DataFrame) -> DataFrame:
    """Maintain the ``hours`` table with reading counts, distinct jobs and hosts, and CPU load per segment and hour."""
    group_keys = ["segment", "hour_start"]
    timestamped_df = readings_df.filter(F.col("time").isNotNull()).withColumn(
        "hour_start", hour_of(F.col("time"))
    )
    unpivoted_df = timestamped_df.unpivot(
        group_keys, ["jid", "host"], "kind", "member"
    ).filter(F.col("member").isNotNull())
    distinct_df = deduplicate_stream(unpivoted_df, [*group_keys, "kind", "member"])
    hourly_df = (
        timestamped_df.select(
            *group_keys, "time", finite_or_null(F.col("value_cpuuser")).alias("cpu")
        )
        .unionByName(distinct_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("time").alias("n_readings"),
            F.count_if(F.col("kind") == "jid").alias("n_jobs"),
            F.count_if(F.col("kind") == "host").alias("n_hosts"),
            (F.count("time") - F.count("cpu")).alias("n_cpu_missing"),
            F.avg("cpu").alias("mean_cpu"),
        )
    )
    table = runner.table("hours", hourly_df.schema, group_keys)
    runner.run_batches(hourly_df, lambda changes_df, _: table.upsert(changes_df))
    return table.read()


def alert_on_key_reuse(
    runner: StreamRunner,
    readings_df: DataFrame,
    history_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the ``alerts`` table of live keys whose start times, including historical ones, are too far apart.

    ``history_df`` is also a stream. It is loaded into state once, so later batches only process their own keys.
    """
    columns = ["segment", "jid", "start_time"]
    starts_df = readings_df.select(*columns, F.lit(True).alias("is_live")).union(
        history_df.select(*columns, F.lit(False))
    )
    ranges_df = start_ranges(starts_df.dropna(), F.max("is_live").alias("is_live"))

    def find_reused_keys(keys_df: DataFrame) -> DataFrame:
        return (
            with_span(keys_df, rules)
            .filter("suspicious AND is_live")
            .drop("suspicious", "is_live")
        )

    table = runner.table(
        "alerts", find_reused_keys(ranges_df).schema, ["segment", "jid"]
    )

    def emit_alerts(changes_df: DataFrame, batch_id: int) -> None:
        if not (alerts_df := find_reused_keys(changes_df)).isEmpty():
            table.upsert(alerts_df)
            log.warning(
                "batch %d holds job ids that look reused; see %s", batch_id, table.path
            )

    runner.run_batches(ranges_df, emit_alerts)
    return table.read()
