"""Pipeline that cleans raw documents and encodes them as token IDs for a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import stages
from tagtide.llm.tables import read_table
from tagtide.workspace import materialize

PIPELINE_STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("secret_scan", stages.redact_secrets),
    ("bpe_encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, so executor loss does not rerun earlier stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
