"""Plans that run each corpus operator on a data directory and summarize its output as counts and digests.

The digests make it cheap to compare results between runs or against another implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tagtide.functions.columns import alias_columns
from tagtide.llm import bpe, decontamination, quality, secret_scan, sharding, simhash
from tagtide.llm.suffix_dedup import remove_duplicate_substrings
from tagtide.llm.tables import read_table, scan_table
from tagtide.llm.token_counts import count_tokens
from tagtide.llm.vocabulary import Vocabulary, read_tokenizer

CONTEXT_TOKENS = 1024
SHARDS = 8


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and summarize the removals per document."""
    return remove_duplicate_substrings(
        scan_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=col("n_bytes") - length("kept"),
            n_spans=_size(col("spans")),
            kept_sha256=sha2("kept", 256),
        ),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    counts = count_tokens(read_table(spark, data_dir), read_tokenizer(spark))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its filter result, and the learned rule that rejected it, if any."""
    model = quality.learn_quality_rules(
        scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = (
        f"quality.{name}"
        for name in (*count_fields, "base_failed", "kept", "rejected_by")
    )
    return quality.with_quality(read_table(spark, data_dir), model).select(
        "doc_id", *fields
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir), scan_table(spark, data_dir, "benchmark"), width=10
    )
    item_ids = array_sort(array_distinct("matches.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=_size(item_ids),
            items_sha256=_array_digest(item_ids),
            contaminated=col("n_hit") > 0,
        ),
    )


def find_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    components = simhash.find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def audit_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.parse(read_tokenizer(spark))
    ids = col("tokens.ids")
    return bpe.with_token_ids(
        read_table(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens=_size(ids),
            ids_sha256=_array_digest(ids),
            decoded_sha256=sha2("tokens.decoded", 256),
        ),
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans without exposing the values. Assignment spans include the key name."""
    tagger = secret_scan.train_tagger(scan_table(spark, data_dir, "documents"))
    spans = col("secrets.spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    regex_kinds = [
        kind for kind in secret_scan.SECRET_KINDS if kind != secret_scan.TAGGED_KIND
    ]
    return secret_scan.with_secrets(
        read_table(spark, data_dir), tagger, whole_matches=True
    ).select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in regex_kinds),
        *alias_columns(
            base_sha256=_array_digest(format_spans(filter_spans(*regex_kinds))),
            spans=array_join(format_spans(spans), ","),
        ),
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight equally weighted shards, and its shard with a ninth added."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = scan_table(spark, data_dir, "documents").select(
        "doc_id",
        *alias_columns(
            size=length(text_bytes).cast("bigint") + 1, text_crc32=crc32(text_bytes)
        ),
    )
    return sharding.with_placement(records, [1] * SHARDS).select(
        *records.columns,
        lit("key").alias("law"),
        "placement.*",
        sharding.rendezvous_shard("doc_id", [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def _size(values: Column) -> Column:
    return size(values).cast("bigint")


def _array_digest(values: Column) -> Column:
    return sha2(concat_ws(",", values.cast("array<string>")), 256)
