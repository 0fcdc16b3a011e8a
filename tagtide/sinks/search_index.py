"""Search indexes that keep one document per id.

Each document includes the ``logPosition`` of its source message. Deduplication keeps the highest position.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, to_json, unix_micros
from pyspark.sql.types import ArrayType, DataType, StructType

from tagtide.functions.columns import alias_columns
from tagtide.operators.ranking import last_per_key
from tagtide.schemas import LONG, STRING, TIMESTAMP, extend, struct
from tagtide.sinks.tables import Table

LOG_POSITION = struct(loggedAt=TIMESTAMP, partitionId=LONG, logOffset=LONG)

_ACTION = "index"
_VERSION_TYPE = "external_gte"
_VERSION_FIELD = "logVersion"

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def log_position() -> Column:
    """Build a document's ``logPosition`` field from its source message."""
    position = alias_columns(
        loggedAt="logged_at", partitionId="partition_id", logOffset="log_offset"
    )
    return F.struct(*position).alias("logPosition")


def _version() -> Column:
    return unix_micros("logPosition.loggedAt")


def _serialized_type(data_type: DataType) -> DataType:
    """Return the type used in bulk files, where timestamps are ISO 8601 strings that can be cast back."""
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _serialized_type(field.dataType) for field in data_type}
        )
    return STRING if data_type == TIMESTAMP else data_type


@dataclass(frozen=True)
class DocumentType:
    """The schema and id field of an index's documents."""

    schema: StructType
    id_field: str

    def newest(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents by id, keeping the one with the highest log position."""
        return last_per_key(
            documents.select(*self.schema.names), [self.id_field], ["logPosition"]
        )


class BulkFileIndex:
    """An offline index stored as files that can be posted directly to the Elasticsearch bulk API.

    Replayed or out-of-order messages never overwrite a newer document. The index is compacted once it exceeds
    ``max_commits`` live commits. The ``index`` field is reserved for action lines and must not appear in documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        document_type: DocumentType,
        max_commits: int = 100,
    ):
        self._max_commits = max_commits
        self._lines = Table(spark, path, "value string", file_format="text")
        line_schema = extend(
            _serialized_type(document_type.schema), **{_ACTION: struct(_id=STRING)}
        )
        self._parsed_lines = Table(spark, path, line_schema, file_format="json")
        self._type = document_type

    def upsert(self, documents: DataFrame, batch_id: str | None = None) -> None:
        """Upsert documents by id, creating the index if it does not exist."""
        self._lines.append(self._bulk_lines(self._type.newest(documents)), batch_id)
        if len(self._lines.live_commits()) > self._max_commits:
            self.compact()

    def read(self) -> DataFrame:
        """Read the latest document per id. Action lines are filtered and unused columns pruned in the scan."""
        commits = self._lines.live_commits()
        documents = (
            self._parsed_lines.read_commits(commits)
            .filter(col(_ACTION).isNull())
            .select(
                *(col(field.name).cast(field.dataType) for field in self._type.schema)
            )
        )
        return self._type.newest(documents) if len(commits) > 1 else documents

    def compact(self) -> None:
        """Rewrite the current documents as a single commit so that reads skip older versions."""
        self._lines.replace(self._bulk_lines(self.read()))

    def _bulk_lines(self, documents: DataFrame) -> DataFrame:
        action_metadata = alias_columns(
            _id=col(self._type.id_field).cast("string"),
            version=_version(),
            version_type=lit(_VERSION_TYPE),
        )
        action = to_json(F.struct(F.struct(*action_metadata).alias(_ACTION)))
        return documents.select(
            concat_ws("\n", action, to_json(F.struct("*"), _JSON_OPTIONS)).alias(
                "value"
            )
        )


class ElasticsearchIndex:
    """A live index accessed through the Elasticsearch Spark connector. ``options`` are forwarded to the connector.

    Each document uses its arrival time as an external version, so the index rejects stale updates.
    The connector logs rejected documents instead of failing the batch.
    """

    FORMAT = "org.elasticsearch.spark.sql"

    def __init__(
        self,
        spark: SparkSession,
        document_type: DocumentType,
        options: Mapping[str, str],
    ):
        self._spark = spark
        self._type = document_type
        array_fields = (
            field.name
            for field in document_type.schema
            if isinstance(field.dataType, ArrayType)
        )
        self._options = {
            "es.index.auto.create": "true",
            "es.mapping.id": document_type.id_field,
            "es.mapping.version": _VERSION_FIELD,
            "es.mapping.version.type": _VERSION_TYPE,
            "es.mapping.exclude": _VERSION_FIELD,
            "es.write.rest.error.handlers": "log",
            "es.write.rest.error.handler.log.logger.name": __name__,
            "es.read.field.as.array.include": ",".join(array_fields),
            **options,
        }

    def upsert(self, documents: DataFrame, batch_id: str | None = None) -> None:
        """Upsert documents by id. Writes are idempotent, so ``batch_id`` is unused."""
        versioned_df = self._type.newest(documents).withColumn(
            _VERSION_FIELD, _version()
        )
        versioned_df.write.format(self.FORMAT).options(**self._options).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        """Read the latest document per id."""
        return (
            self._spark.read.format(self.FORMAT)
            .schema(self._type.schema)
            .options(**self._options)
            .load()
        )


SearchIndex = BulkFileIndex | ElasticsearchIndex


def open_index(
    spark: SparkSession, uri: str, document_type: DocumentType
) -> SearchIndex:
    """Open an Elasticsearch index for ``es://host:port/name?option=value``, or a bulk file index for any other URI."""
    parts = urlsplit(uri)
    if parts.scheme != "es":
        return BulkFileIndex(spark, uri, document_type)
    options = {
        "es.nodes": parts.netloc,
        "es.resource": parts.path.lstrip("/"),
        **dict(parse_qsl(parts.query)),
    }
    return ElasticsearchIndex(spark, document_type, options)
