"""An archive of raw messages from any topic, with retention, compliance and compaction maintenance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    decode,
    encode,
    every,
    floor,
    get,
    row_number,
    size,
    split,
    transform,
    when,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.records import NULL_FIELD, parse_field
from tagtide.functions.times import utc_date
from tagtide.jobs.notices import with_compliance_flags
from tagtide.operators.decoding import decode_posts
from tagtide.schemas import (
    DATE,
    LONG,
    MESSAGE,
    RECORD,
    RECORD_DELIMITER,
    STRING,
    extend,
)
from tagtide.sinks.rewritable import RewritableTable, collect_file_names, is_rewritten
from tagtide.workspace import materialize

_PARTITION_COLUMNS = ["topic", "log_day"]
_FILE_COLUMNS = [*_PARTITION_COLUMNS, "file", "file_bytes"]

_DELETE_ACTION = "delete"
_SCRUB_ACTION = "scrub"

# One character per byte, so that non-UTF-8 payloads can be split and rejoined without corruption.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


class RawArchive:
    """Stores raw messages in a ``table`` partitioned by topic and UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str, file_bytes: int = 256 * 2**20):
        schema = extend(MESSAGE, topic=STRING, log_day=DATE)
        self.table = RewritableTable(
            spark, path, schema, partition_by=_PARTITION_COLUMNS
        )
        self._file_bytes = file_bytes

    def write(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Archive one batch of messages, which must have a ``topic`` column."""
        columns = {
            "log_day": utc_date("logged_at"),
            "payload": col("payload").cast("binary"),
        }
        self.table.append(messages.withColumns(columns), batch_id)

    def maintain(self, notices: DataFrame, keep_from: date) -> DataFrame:
        """Expire partitions before ``keep_from``, apply compliance notices, and compact small files.

        Expired partitions are dropped without being decoded, and the rest are decoded once. Only partitions with data
        to delete or scrub, or with new small files, are rewritten, all in one commit. A second run is therefore a
        no-op. Returns the row and file counts per topic and day, before and after maintenance.
        """
        is_retained = col("log_day") >= keep_from
        actions = materialize(self._verdicts(notices, is_retained))
        file_aggregates = alias_columns(
            count=F.sum("count"), is_tainted=count("verdict") > 0
        )
        inventory = materialize(actions.groupBy(*_FILE_COLUMNS).agg(*file_aggregates))
        days_to_rewrite = (
            inventory.filter("is_tainted")
            .select(*_PARTITION_COLUMNS)
            .union(self._fragmented_days(inventory.filter(is_retained)))
        )
        files_to_rewrite = collect_file_names(
            inventory.join(days_to_rewrite, _PARTITION_COLUMNS, "left_semi")
        )

        cleaned = _apply_compliance_actions(
            self.table.read_files(files_to_rewrite), actions, self._outputs(inventory)
        )
        self.table.rewrite(
            [*files_to_rewrite, *collect_file_names(inventory.filter(~is_retained))],
            cleaned,
        )
        return (
            _summarize_by_day(inventory, "before")
            .join(
                _summarize_by_day(self._inventory(), "after"),
                _PARTITION_COLUMNS,
                "left",
            )
            .fillna(0)
        )

    def _verdicts(self, notices: DataFrame, is_retained: Column) -> DataFrame:
        """Return ``file_row`` and ``verdict`` for messages to delete or scrub, and a per-file ``count`` of the rest."""
        stored = self.table.read_files(self.table.live_files())
        unchecked = stored.filter(~is_retained.eqNullSafe(True))
        messages = _plan_compliance_actions(
            stored.filter(is_retained), notices
        ).unionByName(unchecked, allowMissingColumns=True)
        action = when(col("is_deleted"), _DELETE_ACTION).when(
            col("is_scrubbed"), _SCRUB_ACTION
        )
        action_columns = alias_columns(
            verdict=action, file_row=when(action.isNotNull(), col("file_row"))
        )
        return messages.groupBy(*_FILE_COLUMNS, *action_columns).count()

    def _inventory(self) -> DataFrame:
        """Return the size and row ``count`` of each live file without reading any message columns."""
        return (
            self.table.read_files(self.table.live_files())
            .groupBy(*_FILE_COLUMNS)
            .count()
        )

    def _outputs(self, inventory: DataFrame) -> DataFrame:
        """Number each partition's files and bin-pack them whole to the target size, to parallelize large partitions."""
        file_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy("file")
        output_bin = floor(F.sum("file_bytes").over(file_window) / self._file_bytes)
        return inventory.select(
            "file",
            *alias_columns(file_no=row_number().over(file_window), output=output_bin),
        )

    def _fragmented_days(self, inventory: DataFrame) -> DataFrame:
        small_files = inventory.filter(
            col("file_bytes") < self._file_bytes / 4
        ).groupBy(*_PARTITION_COLUMNS)
        needs_compaction = (count("*") > 1) & ~every(is_rewritten())
        return (
            small_files.agg(needs_compaction.alias("can_merge"))
            .filter("can_merge")
            .select(*_PARTITION_COLUMNS)
        )


def _split_fields(payload_column: str = "payload") -> Column:
    return split(decode(payload_column, _BYTE_PRESERVING_CHARSET), RECORD_DELIMITER)


def _plan_compliance_actions(messages: DataFrame, notices: DataFrame) -> DataFrame:
    """Flag, by file and row, the messages of deleted posts and the valid records with a location to scrub."""
    tweet_id, location, user_id = (
        get("fields", RECORD.names.index(name))
        for name in ("tweet_id", "geo_location", "user_id")
    )
    is_json = col("post").isNotNull()
    has_location = ~is_json & (size("fields") == len(RECORD)) & (location != NULL_FIELD)
    id_columns = {
        "post_id": when(is_json, col("post.id")).otherwise(parse_field(tweet_id, LONG)),
        "user_id": when(has_location, parse_field(user_id, LONG)),
    }
    # The JSON parser tries invalid payloads twice, so skip those without a brace, which cannot be objects.
    payload = col("payload")
    payload_columns = {
        "raw": payload,
        "payload": when(payload.cast(STRING).contains("{"), payload),
    }
    decoded = decode_posts(messages.withColumns(payload_columns), "id").withColumn(
        "fields", when(~is_json, _split_fields("raw"))
    )
    return with_compliance_flags(
        decoded.select(*_FILE_COLUMNS, "file_row", *alias_columns(**id_columns)),
        notices,
        "post_id",
    )


def _apply_compliance_actions(
    messages: DataFrame, actions: DataFrame, output_bins: DataFrame
) -> DataFrame:
    """Apply delete and scrub actions to the messages, keeping each output bin in a single Spark partition.

    Actions are unioned with the messages and shuffled to the same output bin. A join would shuffle the payloads again.
    """
    row_actions = actions.dropna(subset=["verdict"]).select(
        *_FILE_COLUMNS, "file_row", "verdict"
    )
    message_window = Window.partitionBy(
        *_PARTITION_COLUMNS, "output", "file_no", "file_row"
    )
    is_message = col("verdict").isNull()
    action = col("fate")
    return (
        messages.unionByName(row_actions, allowMissingColumns=True)
        .join(output_bins, "file")
        .repartition(*_PARTITION_COLUMNS, "output")
        .withColumn("fate", F.max("verdict").over(message_window))
        .filter(is_message & ~action.eqNullSafe(_DELETE_ACTION))
        .withColumn(
            "payload",
            when(action == _SCRUB_ACTION, _scrub_location()).otherwise(col("payload")),
        )
    )


def _scrub_location() -> Column:
    geo_index = RECORD.names.index("geo_location")
    fields = transform(
        _split_fields(),
        lambda field, index: when(index == geo_index, NULL_FIELD).otherwise(field),
    )
    return encode(array_join(fields, RECORD_DELIMITER), _BYTE_PRESERVING_CHARSET)


def _summarize_by_day(inventory: DataFrame, suffix: str) -> DataFrame:
    return inventory.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("count").alias(f"rows_{suffix}"), count("*").alias(f"files_{suffix}")
    )
