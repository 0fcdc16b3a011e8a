"""Plans that decode and validate stored topic messages."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.monitors import WATCHED_PHRASES
from tagtide.operators.decoding import repair_records
from tagtide.reports import messages
from tagtide.reports.schema_drift import detect_schema_drift
from tagtide.sources.tables import read_table, scan_table


def decode_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON topic into typed columns. Malformed messages become rows of nulls."""
    return messages.flatten_posts(read_table(spark, data_dir, "json_messages"))


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON message's epoch timestamp and date string, and compute their difference."""
    return messages.post_times(read_table(spark, data_dir, "json_messages"))


def entity_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON topic's hashtag entities into one row each."""
    return messages.hashtag_entities(read_table(spark, data_dir, "json_messages"))


def phrase_hit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matches in raw payloads with matches in decoded text and profiles, per day and watched phrase."""
    return messages.phrase_hits(
        read_table(spark, data_dir, "json_messages"), WATCHED_PHRASES
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first ten messages of each 3-second batch of the JSON topic."""
    return messages.batch_previews(scan_table(spark, data_dir, "json_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the JSON topic, and whether the schema declares them."""
    return detect_schema_drift(read_table(spark, data_dir, "json_messages"))


def validate_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed messages from the delimited topic with their validation errors."""
    return messages.find_malformed_records(
        read_table(spark, data_dir, "delimited_messages")
    )


def repair_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover all fields of records that indexers must quarantine because a text field contains the delimiter."""
    return repair_records(read_table(spark, data_dir, "delimited_messages")).drop(
        "logged_at", "payload"
    )


def normalize_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the delimited topic's mixed-time-zone dates to timestamps and display strings."""
    return messages.record_dates(read_table(spark, data_dir, "delimited_messages"))
