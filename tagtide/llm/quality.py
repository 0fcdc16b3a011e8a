"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tagtide.functions.columns import alias_columns
from tagtide.llm.decision_list import Rule, first_match, learn_rules
from tagtide.llm.sampling import bounded_sample
from tagtide.llm.text_statistics import with_normalized_words, with_statistics
from tagtide.operators.basic import union_all
from tagtide.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each feature is the ratio of two counts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "flagged_word_share": ("n_flagged_words", "n_words"),
}

# Thresholds for flagging a word: the number (support) and fraction (precision) of texts containing it that are toxic.
_MIN_FLAG_SUPPORT = 5
_MIN_FLAG_PRECISION = 0.95
_FOLDS = (0, 1)


@dataclass(frozen=True)
class QualityRules:
    """Learned rejection rules and the word list used to compute ``n_flagged_words``."""

    rules: tuple[Rule, ...] = ()
    flagged_words: frozenset[str] = frozenset()


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_flagged_words: int = 4_096,
) -> QualityRules:
    """Learn rules that reject documents labelled with ``quality`` 0 or ``toxic`` 1.

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash, and only their statistics
    are collected to the driver. Identical texts are deduplicated and treated as bad if any of their labels is bad.
    Unlabelled rows are skipped, and no rules are learned if there are no labels.

    One feature counts words associated with toxic examples, from a list capped at ``max_flagged_words``. To avoid
    target leakage, it is computed out of fold: each of the two folds uses the words learned from the other.
    """
    examples = materialize(_sample_labelled_examples(docs, labels, max_examples))
    flagged_by_fold = _learn_flagged_words(examples, max_flagged_words)
    statistics_df = union_all(
        [
            with_statistics(
                examples.filter(col("fold") == fold), flagged_by_fold[1 - fold]
            )
            for fold in _FOLDS
        ]
    )
    statistics = col("statistics")
    table = statistics_df.select(
        "bad",
        _fails_base_rules(statistics).alias("fails_base"),
        *alias_columns(**_build_features(statistics)),
    ).toArrow()
    table = table.filter(~table["fails_base"].to_numpy()).sort_by(
        [(name, "ascending") for name in FEATURES]
    )
    features = {name: table[name].to_numpy() for name in _build_features(statistics)}
    rules = learn_rules(features, table["bad"].to_numpy())
    return QualityRules(tuple(rules), frozenset().union(*flagged_by_fold))


def with_quality(
    docs: DataFrame, model: QualityRules, output_col: str = "quality"
) -> DataFrame:
    """Add a struct column with each text's statistics plus ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are in repeated runs. ``rejected_by`` describes the first matching learned rule. Rows are evaluated
    independently, so duplicates get the same result and empty input gives empty output. An existing column named
    ``output_col`` is replaced.
    """
    statistics = col(output_col)
    rejected_by = first_match(model.rules, _build_features(statistics))
    quality_struct = (
        statistics.withField("base_failed", _fails_base_rules(statistics))
        .withField("rejected_by", rejected_by)
        .withField("kept", ~_fails_base_rules(statistics) & rejected_by.isNull())
    )
    return with_statistics(docs, model.flagged_words, output_col).withColumn(
        output_col, quality_struct
    )


def _fails_base_rules(statistics: Column) -> Column:
    too_repetitive = (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * statistics["n_words"]
    )
    return (statistics["n_words"] < MIN_WORDS) | too_repetitive


def _build_features(statistics: Column) -> dict[str, Column]:
    ratios = {
        name: statistics[numerator] / greatest(statistics[denominator], lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }
    return ratios | {"n_flagged_words": statistics["n_flagged_words"]}


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a deduplicated sample of labelled texts with ``bad``, ``toxic`` and ``fold`` columns."""
    is_toxic = col("toxic").eqNullSafe(1)
    valid_labels = labels.filter(isnotnull("quality") | is_toxic).select(
        "doc_id",
        *alias_columns(bad=col("quality").eqNullSafe(0) | is_toxic, toxic=is_toxic),
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(bounded_sample(valid_labels, limit)), "doc_id")
        .groupBy("text")
        .agg(*alias_columns(bad=F.max("bad"), toxic=F.max("toxic")))
        .withColumn("fold", pmod(xxhash64("text"), lit(len(_FOLDS))))
    )


def _learn_flagged_words(examples: DataFrame, limit: int) -> list[set[str]]:
    """Return, for each fold, the words that occur almost exclusively in toxic texts."""
    toxic_count = col("toxic_texts")
    rows = (
        with_normalized_words(examples)
        .select("fold", "toxic", explode_outer("words").alias("word"))
        .filter(isnotnull("word"))
        .groupBy("fold", "word")
        .agg(*alias_columns(toxic_texts=count_if("toxic"), texts=count("*")))
        .filter(
            (toxic_count >= _MIN_FLAG_SUPPORT)
            & (toxic_count >= _MIN_FLAG_PRECISION * col("texts"))
        )
        .orderBy(toxic_count.desc(), "word", "fold")
        .limit(limit)
        .collect()
    )
    return [{row.word for row in rows if row.fold == fold} for fold in _FOLDS]
