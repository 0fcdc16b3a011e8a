"""Plans that aggregate the JSON topic over event-time windows, covering every output mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.jobs import windowed
from tagtide.jobs.windowed import LANGUAGE_WINDOW_SCHEMA, LANGUAGE_WINDOW_KEY
from tagtide.plans.run import Run
from tagtide.sinks.tables import KeyedTable
from tagtide.sources.replay import run_replay, with_replay_options
from tagtide.sources.tables import read_keywords, read_table
from tagtide.streaming.runner import start_stream


def language_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored messages per user language in 7-minute windows sliding every 3 minutes, as a batch job."""
    return windowed.language_windows(
        read_table(spark, data_dir, "json_messages"), watermark=None
    )


def language_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream windowed language counts in complete mode, so late messages are always counted."""
    run = Run(spark, data_dir, "language_windows_stream")
    return run.completed(windowed.language_windows(run.stream()))


def language_windows_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed language counts over daily batches, appending each window once the watermark closes it."""
    run = Run(spark, data_dir, "language_windows_append")
    replay = run.daily_replay()
    return run.appended_in_steps(
        windowed.language_windows(replay.stream()), replay, flush=True
    )


def language_windows_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert windowed language counts into a serving table after each daily batch, counting updates per row."""
    run = Run(spark, data_dir, "language_windows_update")
    replay = run.daily_replay()
    changes = windowed.language_windows(replay.stream()).withColumn(
        "updates", lit(1).cast("bigint")
    )
    table = KeyedTable(
        spark,
        run.path("windows"),
        changes.schema,
        LANGUAGE_WINDOW_KEY,
        additive=["updates"],
    )
    run_replay(
        start_stream(
            changes, table.upsert, with_replay_options(run.options()), "update"
        ),
        replay,
    )
    return table.read()


def language_windows_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the stored topic to find language windows whose count changed after their grace period."""
    run = Run(spark, data_dir, "language_windows_late_corrections")
    table = KeyedTable(
        spark, run.path("windows"), LANGUAGE_WINDOW_SCHEMA, LANGUAGE_WINDOW_KEY
    )
    return windowed.correct_language_windows(run.table(), table)


def unique_language_windows_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per language and window, restarting the stream halfway through the input."""
    run = Run(spark, data_dir, "unique_language_windows_restart")
    (replay,) = run.ordered_replays("logged_at", run.table())
    counts = windowed.unique_language_windows(replay.stream())

    replay.deliver(*replay.slices[: len(replay.slices) // 2])
    run.upserted(counts, LANGUAGE_WINDOW_KEY)
    replay.deliver(*replay.slices)
    run.upserted(counts, LANGUAGE_WINDOW_KEY)
    # The final restart has no new input, so the table is unchanged.
    return run.upserted(counts, LANGUAGE_WINDOW_KEY)


def influential_english_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-window ``big data`` mentions and reach for English-language accounts with over 100 followers."""
    run = Run(spark, data_dir, "influential_english_windows")
    return run.upserted(windowed.influential_windows(run.stream()), ["window_start"])


def client_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per client app in one-hour tumbling windows."""
    run = Run(spark, data_dir, "client_tumbling_counts")
    return run.upserted(
        windowed.client_windows(run.stream()), ["window_start", "client"]
    )


def keyword_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sliding window and tracked keyword."""
    run = Run(spark, data_dir, "keyword_windows_stream")
    counts = windowed.count_keyword_windows(
        run.stream(), read_keywords(spark, data_dir)
    )
    return run.upserted(counts, ["window_start", "keyword"])


def approx_window_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and estimate distinct authors per sliding window and user language."""
    run = Run(spark, data_dir, "approx_window_authors")
    return run.upserted(windowed.author_windows(run.stream()), LANGUAGE_WINDOW_KEY)
