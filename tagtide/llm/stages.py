"""Pipeline stages from raw documents to token ids. Each stage consumes the output of the previous one.

Every stage except the last preserves its input columns, including extra columns of any name, and returns an empty
DataFrame for empty input. Texts are processed in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    size,
    struct,
    to_json,
)

from tagtide.llm import bpe, decontamination, quality, secret_scan, simhash
from tagtide.llm.tables import scan_table
from tagtide.llm.tasks import unique_column_name
from tagtide.llm.vocabulary import Vocabulary, read_tokenizer
from tagtide.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and the rules learned from ``labels``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = quality.learn_quality_rules(docs, scan_table(spark, data_dir, "labels"))
    quality_col = unique_column_name(docs, "quality")
    return (
        quality.with_quality(docs, model, quality_col)
        .filter(col(quality_col)["kept"])
        .drop(quality_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster (3-word shingles, Hamming distance up to 3).

    Null and empty texts belong to one cluster. Rows that share an id are treated as one document: if the id is
    kept, only the row whose JSON serialization sorts first is returned. Rows with a null id are dropped.
    """
    clusters = simhash.find_near_duplicates(docs, shingle_words=3, distance=3)
    id_stats = clusters.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("n_rows"),
    )
    is_kept = col("stays").eqNullSafe(True)
    ids_to_dedup = materialize(
        id_stats.filter(~is_kept | (col("n_rows") > 1)).select(
            "doc_id", is_kept.alias("stays")
        )
    )
    unique_docs = _exclude_documents(docs, ids_to_dedup)
    if ids_to_dedup.filter("stays").isEmpty():
        return unique_docs
    duplicates = docs.join(ids_to_dedup.filter("stays"), "doc_id", "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a ``benchmark`` item.

    Null and empty texts are kept. Rows with the same id (including null) are all dropped if any is contaminated.
    """
    overlaps = decontamination.find_contamination(
        docs, scan_table(spark, data_dir, "benchmark"), width=10
    )
    return _exclude_documents(
        docs, materialize(overlaps.filter(col("n_hit") > 0).select("doc_id"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the modified texts.

    No rows are dropped, and null texts remain null.
    """
    secrets_col = unique_column_name(docs, "secrets")
    redacted = col(secrets_col)["redacted"]
    updates = {"text": redacted, "n_chars": length(redacted)}
    return (
        secret_scan.with_secrets(docs, secret_scan.train_tagger(docs), secrets_col)
        .withColumns(
            {
                name: coalesce(expr, name)
                for name, expr in updates.items()
                if name in docs.columns
            }
        )
        .drop(secrets_col)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, the token ``ids`` and an ``is_lossless`` round-trip flag.

    Null and empty texts produce no ids and count as lossless. Invalid UTF-8 bytes do not round-trip.
    """
    vocabulary = Vocabulary.parse(read_tokenizer(spark))
    encoded = bpe.with_token_ids(
        docs.select("doc_id", "text"), vocabulary, round_trip=True
    )
    is_lossless = (col("tokens.decoded") == coalesce("text", lit(""))).alias(
        "is_lossless"
    )
    return encoded.select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        "tokens.ids",
        is_lossless,
    )


def _exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    join_key = unique_column_name(docs, "dropped_id")
    join_condition = col("doc_id").eqNullSafe(col(join_key))
    return docs.join(
        excluded_ids.select(col("doc_id").alias(join_key)), join_condition, "left_anti"
    )
