"""Run a corpus operator on stored data and write its full output as Parquet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import (
    bpe,
    chat,
    decontamination,
    fixity,
    quality,
    secret_scan,
    sharding,
    simhash,
    warc,
)
from tagtide.llm.suffix_dedup import remove_duplicate_substrings
from tagtide.llm.token_counts import count_tokens
from tagtide.llm.vocabulary import (
    DEFAULT_FILE,
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
    read_tokenizer,
)
from tagtide.session import build_session
from tagtide.sources.tables import repartition_if_needed

Job = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand. Fail without overwriting if the output directory already exists."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master, f"tagtide {args.command}")
    args.job(spark, args).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``job`` to the function that runs it."""
    parser = ArgumentParser(prog="python -m tagtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job, input_help: str = "Parquet rows of doc_id and text"
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="a new folder")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("quality", _run_quality).add_argument(
        "--labels", required=True, help="Parquet rows of doc_id, quality and toxic"
    )
    add_command("repeats", _run_passage_dedup).add_argument(
        "--length", type=int, default=50, help="the shortest repeat, in bytes"
    )
    add_command("secrets", _run_secret_scan)
    add_command("shard", _run_sharding).add_argument(
        "--weights", type=float, nargs="+", required=True, help="one per shard"
    )

    audit_parser = add_command("audit-warc", _run_warc_audit, "a folder of WARC files")
    audit_parser.add_argument(
        "--replica", required=True, help="the folder of their copies"
    )
    audit_parser.add_argument(
        "--streamed",
        action="store_true",
        help="read files of any size a few megabytes at a time",
    )

    near_duplicates_parser = add_command("near-duplicates", _run_near_duplicates)
    near_duplicates_parser.add_argument(
        "--shingle-words", type=int, default=3, help="the words in a shingle"
    )
    near_duplicates_parser.add_argument(
        "--distance",
        type=int,
        default=3,
        help="the most bits in which linked fingerprints differ",
    )

    contamination_parser = add_command("contamination", _run_contamination)
    contamination_parser.add_argument(
        "--benchmark", required=True, help="Parquet rows of item_id and text"
    )
    contamination_parser.add_argument(
        "--width", type=int, default=10, help="the words in a window"
    )
    contamination_parser.add_argument(
        "--slop", type=int, default=0, help="how many other words a match may hold"
    )

    for tokenizer_parser in (
        add_command("token-counts", _run_token_counts),
        add_command("encode", _run_encode),
        add_command(
            "chat", _run_chat_format, "Parquet rows of conv_id, turn, role and text"
        ),
    ):
        tokenizer_parser.add_argument(
            "--tokenizer",
            help=f"its file; by default ${TOKENIZER_DIR_ENV_VAR}/{DEFAULT_FILE}",
        )
    return parser


def _run_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn quality rules from labels, and add each document's statistics and classification."""
    docs_df = _read_input(spark, args)
    return quality.with_quality(
        docs_df, quality.learn_quality_rules(docs_df, spark.read.parquet(args.labels))
    )


def _run_passage_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove duplicate passages that already appear in an earlier document."""
    return remove_duplicate_substrings(spark.read.parquet(args.input), args.length)


def _run_secret_scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Output each document's secret spans and redacted text, dropping the original text."""
    docs_df = _read_input(spark, args)
    return secret_scan.with_secrets(docs_df, secret_scan.train_tagger(docs_df)).select(
        "doc_id", "secrets.*"
    )


def _run_sharding(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign each document a shard and a slot within that shard."""
    return sharding.with_placement(spark.read.parquet(args.input), args.weights)


def _run_warc_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the records that differ between a web archive and its replica."""
    return fixity.audit_replica(
        *(
            warc.read_archive(spark, path, args.streamed)
            for path in (args.input, args.replica)
        )
    )


def _run_near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.find_near_duplicates(
        _read_input(spark, args), args.shingle_words, args.distance
    )


def _run_contamination(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the spans in each document that match benchmark text."""
    benchmark_df = spark.read.parquet(args.benchmark)
    return decontamination.find_contamination(
        _read_input(spark, args), benchmark_df, args.width, args.slop
    )


def _run_token_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(_read_input(spark, args), read_tokenizer(spark, args.tokenizer))


def _run_encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode each document as token IDs."""
    return bpe.with_token_ids(
        _read_input(spark, args), _vocabulary(spark, args)
    ).select("doc_id", "tokens.ids")


def _run_chat_format(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render and encode conversations, with a loss mask that selects the assistant's messages."""
    return chat.format_conversations(
        spark.read.parquet(args.input), chat.ChatEncoder(_vocabulary(spark, args))
    )


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_if_needed(spark.read.parquet(args.input), args.input)


def _vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    return Vocabulary.parse(read_tokenizer(spark, args.tokenizer))
