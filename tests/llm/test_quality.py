import re
import string
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tagtide.llm import plans
from tagtide.llm.decision_list import Condition, covers, first_match, learn_rules
from tagtide.llm.quality import QualityRules, learn_quality_rules, with_quality
from tagtide.llm.tables import read_table, scan_table
from tagtide.llm.text_statistics import with_statistics
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def compute_expected_quality_metrics(text, flagged_words=()):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(words)),
        *(
            sum(map(text.count, chars))
            for chars in (string.ascii_uppercase, string.digits, string.punctuation)
        ),
        sum(
            word.encode().lower().decode().strip(string.punctuation) in flagged_words
            for word in words
        ),
    )


def test_statistics_for_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "a b\n \na b\na b \n \na b\r\n#1 <Oaf>! oafs"),
        (51, "x x x x"),
        (52, "x x x"),
    ]
    stats_df = with_statistics(make_documents_df(spark, rows), {"oaf", "one"}).select(
        "doc_id", "statistics"
    )
    assert_df_rows_equal(
        stats_df,
        [
            (doc_id, compute_expected_quality_metrics(text, {"oaf", "one"}))
            for doc_id, text in rows
        ],
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_distinct):
        return " ".join(["x"] * n_repeated + [f"w{n}" for n in range(n_distinct)])

    rows = [
        (1, make_text(0, 49)),
        (2, make_text(0, 50)),
        (3, make_text(50, 50)),
        (4, make_text(51, 50)),
        (5, None),
    ]
    quality_df = with_quality(make_documents_df(spark, rows), QualityRules()).select(
        "doc_id", "quality.kept", "kept"
    )
    assert_df_rows_equal(
        quality_df, [(doc_id, doc_id in (2, 3), "my kept") for doc_id, _ in rows]
    )


def test_learns_conjunction_and_second_rule_despite_label_noise():
    def generate_dataset(seed):
        features = dict(
            zip("abcd", np.random.default_rng(seed).random((4, 4000)), strict=True)
        )
        return features, ((features["a"] > 0.6) & (features["b"] <= 0.3)) | (
            features["c"] > 0.9
        )

    features, labels = generate_dataset(1)
    rules = learn_rules(
        features, labels ^ (np.random.default_rng(2).random(4000) < 0.03)
    )
    features, labels = generate_dataset(3)
    assert (
        np.any([covers(rule, features) for rule in rules], axis=0) == labels
    ).mean() > 0.99
    assert sum(map(len, rules)) <= 12


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(0)
    assert learn_rules({"a": rng.random(2000)}, rng.random(2000) < 0.2) == []


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        (Condition("a", True, 5), Condition("a", False, 7)),
        (Condition("a", True, 2),),
    ]
    matched_df = make_df(spark, [(1,), (6,), (9,)], "a int").select(
        "a", first_match(rules, {"a": col("a")})
    )
    assert_df_rows_equal(matched_df, [(1, None), (6, "a > 5 and a <= 7"), (9, "a > 2")])


def test_training_handles_null_and_duplicate_labels_and_empty_input(spark):
    rows = [
        (n, generate_text(n, 80).upper() if n % 4 == 0 else generate_text(n, 80))
        for n in range(100, 180)
    ]
    labels = [(n, int(n % 4 > 0), None) for n, _ in rows[:60]] + [
        (100, 0, 0),
        (None, 0, 0),
        (3, None, None),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    model = learn_quality_rules(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    predictions_df = with_quality(docs_df.filter("doc_id >= 160"), model).select(
        "doc_id", "quality.kept"
    )
    assert_df_rows_equal(predictions_df, [(n, n % 4 > 0) for n in range(160, 180)])

    assert (
        learn_quality_rules(docs_df, make_df(spark, [], LABELS_SCHEMA))
        == QualityRules()
    )
    assert (
        learn_quality_rules(
            make_documents_df(spark, []), make_df(spark, labels, LABELS_SCHEMA)
        )
        == QualityRules()
    )
    assert with_quality(make_documents_df(spark, []), model).collect() == []


def test_keep_rates_for_held_out_documents_passing_base_rules(spark, large_sample_dir):
    docs_df = read_table(spark, large_sample_dir)
    labels_df = scan_table(spark, large_sample_dir, "labels")
    model = learn_quality_rules(docs_df, labels_df.filter("doc_id % 4 > 0"))
    predictions_df = with_quality(docs_df, model, "verdict").join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    predictions_df = predictions_df.filter("NOT verdict.base_failed")
    keep_rates_df = predictions_df.groupBy("quality", "toxic").agg(
        avg(col("verdict.kept").cast("int"))
    )
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in keep_rates_df.collect()
    }
    assert keep_rates[1, 0] > 0.99
    assert keep_rates[0, 0] < 0.02
    assert keep_rates[1, 1] < 0.3


def test_evaluate_quality_on_sample_documents(spark, sample_dir, sample_texts):
    result_df = plans.evaluate_quality(spark, sample_dir)
    counts = [
        (doc_id, *compute_expected_quality_metrics(text)[:5])
        for doc_id, text in sample_texts
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts]
    assert_df_rows_equal(result_df.drop("kept", "rejected_by"), expected)
    assert (
        result_df.filter("kept != (NOT base_failed AND rejected_by IS NULL)").count()
        == 0
    )
