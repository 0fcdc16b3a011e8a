"""Plans that monitor the topics, feed and consumers. Previews are written to this module's logger."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, try_add

from tagtide.jobs import monitors, silences, windowed
from tagtide.operators.basic import union_all
from tagtide.plans.run import Run
from tagtide.reports import health
from tagtide.sinks.console import TABLE_ROWS, Console, TableConsole
from tagtide.sinks.tables import KeyedTable, Table
from tagtide.sources.replay import run_replay, with_replay_options
from tagtide.sources.tables import read_table, scan_table, repartition_if_needed
from tagtide.streaming.metrics import ProgressLog, flag_slowdowns
from tagtide.streaming.runner import start_stream

_log = logging.getLogger(__name__)


def phrase_monitor_stream(
    spark: SparkSession, data_dir: str, streams: int = 2
) -> DataFrame:
    """Union several streams of the JSON topic and return the raw messages that contain a watched phrase."""
    run = Run(spark, data_dir, "phrase_monitor_stream")
    (topic,) = run.topics()
    topic = replace(
        topic,
        partitions=topic.read().agg(try_add(F.max("partition_id"), lit(1))).first()[0],
    )
    monitor = monitors.PhraseMonitor(
        spark, run.path("monitor"), Console(show=_log.info)
    )
    messages = repartition_if_needed(union_all(topic.read_streams(streams)), topic.path)
    start_stream(messages, monitor.write, run.options()).awaitTermination()
    return monitor.hits.read()


def dump_raw_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump all messages from both topics as plain text and return the lines."""
    run = Run(
        spark,
        data_dir,
        "dump_raw_records_stream",
        ["json_messages", "delimited_messages"],
    )
    monitors.dump_records(
        run.topics(), run.path("dump"), run.options()
    ).awaitTermination()
    return monitors.read_dump(spark, run.path("dump"))


def print_console_stream(
    spark: SparkSession, data_dir: str, rows: int = TABLE_ROWS, truncate: bool = True
) -> DataFrame:
    """Print the latest language windows after each daily batch, and return all printed rows."""
    run = Run(spark, data_dir, "print_console_stream")
    replay = run.daily_replay()
    counts = windowed.language_windows(replay.stream())
    output_table = Table(
        spark,
        run.path("printed"),
        f"batch_no int, row_no int, {counts.schema.toDDL()}, table_rows bigint",
    )
    sort_order = [desc("window_start"), desc("count"), "lang"]
    console = TableConsole(sort_order, rows, truncate, output_table.append)
    run_replay(
        start_stream(
            counts, console.write, with_replay_options(run.options()), "complete"
        ),
        replay,
    )
    return output_table.read()


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark and total, malformed, missing-timestamp and late JSON message counts per daily batch."""
    run = Run(spark, data_dir, "batch_metrics")
    replay = run.daily_replay()
    metrics = monitors.BatchMetrics(spark, run.path("metrics"))
    run_replay(
        metrics.start(replay.stream(), with_replay_options(run.options())), replay
    )
    return metrics.table.read()


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the language-window consumer's throughput, durations, state size and slowdowns per daily batch."""
    run = Run(spark, data_dir, "stream_progress_report")
    replay = run.daily_replay()
    window_table = KeyedTable(
        spark,
        run.path("windows"),
        windowed.LANGUAGE_WINDOW_SCHEMA,
        windowed.LANGUAGE_WINDOW_KEY,
    )
    progress = ProgressLog(spark, run.path("progress"))
    counts = windowed.language_windows(replay.stream(), observed=True)
    options = replace(with_replay_options(run.options()), count_state=True)
    run_replay(
        start_stream(counts, window_table.upsert, options, "update"),
        replay,
        after_batch=progress.note,
    )
    progress.save()
    return flag_slowdowns(progress.read()).drop("query_id")


def topic_silences_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 7 minutes between JSON topic messages, and report the backlog after each gap."""
    run = Run(spark, data_dir, "topic_silences_stream")
    (replay,) = run.ordered_replays("logged_at", run.table().select("logged_at"))
    detector = silences.SilenceDetector(spark, run.path("detector"))
    run_replay(
        detector.start(replay.stream(), with_replay_options(run.options())), replay
    )
    return detector.read()


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, volume, offset gaps and duplicate payloads for each partition of both topics."""

    def audit_topic(topic: str) -> DataFrame:
        partition_stats = health.audit_partitions(
            scan_table(spark, data_dir, f"{topic}_messages")
        )
        return partition_stats.select(lit(topic).alias("topic"), "*")

    return audit_topic("json").unionByName(audit_topic("delimited"))


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that could be dropped as late under each candidate watermark delay."""
    return health.watermark_delays(read_table(spark, data_dir, "json_messages"))


def feed_coverage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered and undelivered feed volume per hour."""
    return health.feed_coverage(
        scan_table(spark, data_dir, "statuses"),
        scan_table(spark, data_dir, "feed_notices"),
    )


def feed_connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the limit, stall, deletion and scrub notices received on each feed connection."""
    return health.connection_log(scan_table(spark, data_dir, "feed_notices"))
