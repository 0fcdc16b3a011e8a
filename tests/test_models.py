"""Tests for model quality on held-out data and model behaviour on edge cases."""

import math
import random
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tagtide.models import (
    author_segments,
    bots,
    post_keywords,
    retweets,
    tag_recommendations,
    themes,
    volume_forecast,
)
from tagtide.plans import learning
from tagtide.session import temporary_settings
from tagtide.sources.tables import read_keywords, read_posts, read_table
from tagtide.workspace import SHARED_FOLDER_SETTING, materialize
from tests import brute_force
from tests.brute_force import collect_sets_by_key
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    make_df,
    make_messages_df,
    make_post_json,
    collect_rows,
    select,
    collect_column,
)


def test_bot_classifier_meets_roc_auc_threshold(spark, large_sample_dir):
    scored = learning.classify_automated_accounts(spark, large_sample_dir)
    test_rows = collect_rows(scored.filter("data_split = 'test'"), "automated", "score")
    assert len(test_rows) >= 500
    assert brute_force.roc_area(test_rows) >= 0.85
    assert collect_column(bots.quality(scored), "roc_area") == [
        pytest.approx(brute_force.roc_area(test_rows), abs=0.01)
    ]


def test_every_author_gets_a_bot_score(spark, awkward_dir):
    query = """SELECT DISTINCT user_id, if(automated IS NULL, 'unlabelled', if(user_id % 5 = 0, 'test', 'train')),
               automated FROM current_posts LEFT JOIN account_labels USING (user_id)"""
    result = collect_rows(learning.classify_automated_accounts(spark, awkward_dir))
    assert_same_rows(
        [row[:3] for row in result], select(awkward_dir, "current_posts", query)
    )
    assert all(0 <= row[3] <= 1 for row in result)


def test_held_out_labels_do_not_leak_into_bot_model(spark, awkward_dir):
    def train_and_score(labels):
        accounts = bots.build_examples(read_posts(spark, awkward_dir), labels)
        return dict(
            collect_rows(bots.score(bots.train(accounts), accounts), "user_id", "score")
        )

    labels = read_table(spark, awkward_dir, "account_labels")
    flipped_labels = labels.withColumn(
        "automated", expr("if(user_id % 5 = 0, 1 - automated, automated)")
    )
    assert train_and_score(flipped_labels) == pytest.approx(
        train_and_score(labels), abs=1e-6
    )
    assert (
        len(set(train_and_score(labels.withColumn("automated", lit(1))).values())) == 1
    )


def test_keyword_model_beats_majority_class_baseline(spark, sample_dir):
    scored = learning.predict_post_keyword(spark, sample_dir)
    result = collect_rows(scored)
    ((majority_class, _),) = Counter(
        keyword for _, split, keyword, _ in result if split == "train"
    ).most_common(1)
    test_rows = [
        (keyword, predicted)
        for _, split, keyword, predicted in result
        if split == "test"
    ]
    accuracy = mean(keyword == predicted for keyword, predicted in test_rows)
    baseline_accuracy = mean(keyword == majority_class for keyword, _ in test_rows)
    assert len(test_rows) >= 200 and accuracy >= 1.5 * baseline_accuracy
    assert_same_rows(
        collect_rows(post_keywords.quality(scored)),
        [(len(test_rows), accuracy, baseline_accuracy)],
    )


def test_every_text_gets_a_keyword_seen_in_training(spark, awkward_dir):
    query = """SELECT status_id, if(len(tracked) <> 1, 'unlabelled', if(status_id % 5 = 0, 'test', 'train')),
                      if(len(tracked) = 1, tracked[1], NULL) FROM current_posts WHERE text IS NOT NULL"""
    result = collect_rows(learning.predict_post_keyword(spark, awkward_dir))
    assert_same_rows(
        [row[:3] for row in result], select(awkward_dir, "current_posts", query)
    )
    assert {row[3] for row in result} <= {row[2] for row in result if row[1] == "train"}


def test_keyword_model_excludes_hashtags_from_features(spark, awkward_dir):
    texts = make_df(
        spark,
        list(enumerate(["#tide", "#REEF", "#Écume"] * 4)),
        "status_id bigint, text string",
    )
    posts = post_keywords.examples(texts, read_keywords(spark, awkward_dir))
    assert (
        len(
            set(
                collect_column(
                    post_keywords.score(post_keywords.train(posts), posts), "predicted"
                )
            )
        )
        == 1
    )


def test_retweet_model_beats_mean_baseline(spark, sample_dir):
    scored = learning.predict_retweets(spark, sample_dir)
    result = collect_rows(scored)
    train_mean = mean(
        math.log1p(count) for _, split, count, _ in result if split == "train"
    )
    test_rows = [
        (math.log1p(count), predicted)
        for _, split, count, predicted in result
        if split == "test"
    ]
    rmse = math.sqrt(mean((actual - predicted) ** 2 for actual, predicted in test_rows))
    baseline_rmse = math.sqrt(
        mean((actual - train_mean) ** 2 for actual, _ in test_rows)
    )
    assert len(test_rows) >= 500 and rmse <= 0.9 * baseline_rmse
    assert_same_rows(
        collect_rows(retweets.quality(scored)), [(len(test_rows), rmse, baseline_rmse)]
    )


def test_every_post_gets_a_finite_retweet_prediction(spark, awkward_dir):
    query = """SELECT status_id, if(retweet_count >= 0, if(status_id % 5 = 0, 'test', 'train'), 'unlabelled'),
               retweet_count FROM current_posts"""
    result = collect_rows(learning.predict_retweets(spark, awkward_dir))
    assert_same_rows(
        [row[:3] for row in result], select(awkward_dir, "current_posts", query)
    )
    assert all(0 <= row[3] < math.inf for row in result)


def test_favorite_counts_and_held_out_labels_do_not_leak_into_retweet_model(
    spark, sample_dir
):
    def train_and_score(statuses):
        posts = retweets.examples(statuses)
        return dict(
            collect_rows(
                retweets.score(retweets.train(posts), posts),
                "status_id",
                "predicted_log",
            )
        )

    statuses = read_posts(spark, sample_dir)
    overrides = {
        "favorite_count": lit(7),
        "retweet_count": expr("if(status_id % 5 = 0, 999, retweet_count)"),
    }
    assert train_and_score(statuses.withColumns(overrides)) == pytest.approx(
        train_and_score(statuses), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_hourly_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    posts = select(
        data_dir,
        "current_posts",
        "SELECT lang, created_at::DATE, hour(created_at) FROM current_posts",
    )
    *train_days, target_day = sorted({day for _, day, _ in posts})
    train_counts = Counter(
        (lang, hour) for lang, day, hour in posts if day < target_day
    )
    result = collect_rows(learning.forecast_language_volume(spark, data_dir))
    mae = mean(abs(actual - forecast) for _, _, actual, forecast in result)
    assert mae < mean(
        abs(actual - train_counts[lang, start.hour] / len(train_days))
        for lang, start, actual, _ in result
    )


def test_forecast_covers_every_hour_of_known_languages_without_target_day_leakage(
    spark,
):
    minutes_per_day = 1440
    posts = [
        (None, make_timestamp(5)),
        (None, make_timestamp(2 * minutes_per_day + 5)),
        ("en", make_timestamp(23 * 60)),
    ] + [
        (None, make_timestamp(3 * minutes_per_day)),
        ("new", make_timestamp(3 * minutes_per_day)),
    ] * 50
    result = collect_rows(
        volume_forecast.forecast_last_day(
            make_df(spark, posts, "lang string, created_at timestamp")
        )
    )
    forecasts = {
        (None, 23): 0.15,
        (None, 0): 0.7,
        (None, 1): 0.15,
        ("en", 22): 0.075,
        ("en", 23): 0.35,
        ("en", 0): 0.075,
    }
    expected = [
        (
            lang,
            make_timestamp(3 * minutes_per_day + 60 * hour),
            50 if (lang, hour) == (None, 0) else 0,
            forecasts.get((lang, hour), 0.0),
        )
        for lang in (None, "en")
        for hour in range(24)
    ]
    assert_same_rows(result, expected)


def test_author_segments_have_low_within_cluster_variance(spark, sample_dir):
    result = collect_rows(learning.cluster_authors(spark, sample_dir))
    points = np.array([row[1:5] for row in result])
    segments = np.array([row[5] for row in result])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_author_features_use_latest_valid_profile(spark, data_dir):
    query = """SELECT user_id, ln(1.0 + n[1]), ln(1.0 + n[2]), ln(1.0 + n[3]), ln(1.0 + n[4])
               FROM (SELECT *, [author.followers_count, author.friends_count, author.favourites_count,
                                author.statuses_count] AS n FROM current_posts)
               WHERE len([x FOR x IN n IF x >= 0]) = 4
               QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, status_id DESC) = 1"""
    result = learning.cluster_authors(spark, data_dir)
    assert_same_rows(
        collect_rows(result.drop("segment")), select(data_dir, "current_posts", query)
    )


@pytest.mark.parametrize("places", [[1.0], [1.0, 1.0, 5.0]])
def test_clustering_handles_fewer_distinct_authors_than_segments(spark, places):
    schema = ", ".join(f"{name} double" for name in author_segments.FEATURE_COLUMNS)
    segmented = author_segments.assign_segments(
        make_df(spark, [(value,) * 4 for value in places], schema)
    )
    centroids = collect_rows(
        author_segments.compute_segment_centroids(segmented), "log_followers", "authors"
    )
    assert dict(centroids) == Counter(places)


def test_single_training_keyword_is_always_predicted(spark, awkward_dir):
    texts = make_df(
        spark,
        [(1, "#tide"), (2, "kelp"), (5, "#reef")],
        "status_id bigint, text string",
    )
    posts = post_keywords.examples(texts, read_keywords(spark, awkward_dir))
    assert (
        collect_column(
            post_keywords.score(post_keywords.train(posts), posts), "predicted"
        )
        == ["tide"] * 3
    )


def split_tag_usage(data_dir):
    """Split (user ID, tag) pairs into train (before the last day) and test (the last day) lists."""
    query = (
        "SELECT user_id, unnest(marked), created_at::DATE = (SELECT max(created_at)::DATE FROM current_posts) "
        "FROM current_posts"
    )
    tag_uses = select(data_dir, "current_posts", query)
    return (
        [(user, tag) for user, tag, is_last_day in tag_uses if is_last_day == is_test]
        for is_test in (False, True)
    )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    train_uses, _ = split_tag_usage(data_dir)
    tags_by_user = collect_sets_by_key(train_uses)
    use_counts = Counter(train_uses)
    popularity = Counter(tag for _, tag in use_counts)
    peer_groups = collect_sets_by_key(
        (max(tags, key=lambda tag: (use_counts[user, tag], popularity[tag], tag)), user)
        for user, tags in tags_by_user.items()
    )
    expected = []
    for group in peer_groups.values():
        peer_counts = Counter(tag for peer in group for tag in tags_by_user[peer])
        scores = {
            tag: (peer_counts[tag] + 20 * user_count / len(tags_by_user))
            / (len(group) + 20)
            for tag, user_count in popularity.items()
        }
        for user in group:
            top_tags = sorted(
                scores.keys() - tags_by_user[user],
                key=lambda tag, scores=scores: (-scores[tag], tag),
            )[:5]
            expected += [
                (user, rank, tag, scores[tag]) for rank, tag in enumerate(top_tags, 1)
            ]
    assert_same_rows(
        collect_rows(learning.recommend_hashtags(spark, data_dir)), expected
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train_tags, test_tags = (
        collect_sets_by_key(uses) for uses in split_tag_usage(large_sample_dir)
    )
    new_tags_by_user = {
        user: tags - train_tags[user]
        for user, tags in test_tags.items()
        if user in train_tags and tags - train_tags[user]
    }
    popular_tags = [
        tag
        for tag, _ in Counter(
            tag for tags in train_tags.values() for tag in tags
        ).most_common()
    ]
    baseline_hits = sum(
        not tags.isdisjoint([t for t in popular_tags if t not in train_tags[user]][:5])
        for user, tags in new_tags_by_user.items()
    )

    result = learning.recommend_hashtags(spark, large_sample_dir)
    recommended = collect_sets_by_key(collect_rows(result, "user_id", "tag"))
    hits = sum(
        not tags.isdisjoint(recommended[user])
        for user, tags in new_tags_by_user.items()
    )
    assert hits > baseline_hits
    report = tag_recommendations.hit_rate(
        result, *tag_recommendations.split_tag_uses(read_posts(spark, large_sample_dir))
    )
    assert collect_rows(report, "evaluated_authors", "hits") == [
        (len(new_tags_by_user), hits)
    ]


def test_themes_group_posts_by_subject_not_language(spark):
    rng = random.Random(3)
    subjects = {
        "sea": ["kelp", "reef", "wave", "sail"],
        "hill": ["fern", "moss", "peak", "trail"],
    }
    stop_words = [["the", "and", "of"], ["le", "et", "de"]]
    payloads = [
        None,
        "{",
        make_post_json(-1, text=None),
        make_post_json(-2, text="the and"),
    ]
    for post_id in range(300):
        subject = "sea" if post_id % 3 else "hill"
        text = " ".join(
            rng.sample(subjects[subject], 2)
            + rng.choice(stop_words)
            + [f"#{subject}"] * (post_id % 10 > 0)
        )
        payloads += [make_post_json(post_id, text=text)] * 2
    result = collect_dicts(
        themes.discover_daily_themes(make_messages_df(spark, payloads), themes=2)
    )
    counts_by_top_words = {
        frozenset((row["main_words"] or "").split()[:5]): row["posts"] for row in result
    }
    assert counts_by_top_words == {
        frozenset([*subjects["sea"], "#sea"]): 200,
        frozenset([*subjects["hill"], "#hill"]): 100,
        frozenset(): 1,
    }


def test_theme_shares_cover_every_post_of_every_day(spark, data_dir):
    query = """SELECT coalesce(event_time, logged_at)::DATE FROM json_posts WHERE id IS NOT NULL AND text IS NOT NULL
               QUALIFY log_no = max(log_no) OVER (PARTITION BY id)"""
    daily_counts = Counter(day for (day,) in select(data_dir, "json_posts", query))
    result = collect_dicts(learning.discover_post_topics(spark, data_dir))
    assert {
        day: sum(row["posts"] for row in result if row["post_day"] == day)
        for day in daily_counts
    } == daily_counts
    assert all(
        row["post_share"] == pytest.approx(row["posts"] / daily_counts[row["post_day"]])
        for row in result
    )


def test_document_pooling_preserves_terms_of_large_pools_and_untagged_posts(spark):
    posts = [
        (n, ["sea", "hill"], [f"w{(n * 10 + k) % 5000}" for k in range(10)])
        for n in range(2000)
    ]
    posts += [(-1, [""], ["w1", "lone"]), (-2, [""], ["lone"])]
    documents = themes.pool_documents(
        make_df(spark, posts, "id bigint, pools array<string>, terms array<string>")
    )
    term_lists = collect_column(documents, "terms")
    expected = Counter(term for _, pools, terms in posts for term in terms * len(pools))
    assert Counter(term for terms in term_lists for term in terms) == expected
    assert max(map(len, term_lists)) < 3000 and ["lone"] in term_lists


def test_rare_word_determines_prediction_among_two_thousand_keywords(spark):
    rows = [
        (n, f"the same old news own{n}a own{n}b rare{n}", f"k{n}", "train")
        for n in range(2000)
    ]
    rows += [(-n, f"the old rare{n}", f"k{n}", "test") for n in (1, 777, 1999)]
    posts = make_df(
        spark, rows, "status_id bigint, text string, keyword string, data_split string"
    )
    scored = post_keywords.score(
        post_keywords.train(posts), posts.filter("data_split = 'test'")
    )
    assert sorted(collect_rows(scored, "keyword", "predicted")) == [
        (keyword, keyword) for keyword in ("k1", "k1999", "k777")
    ]


def test_scoring_does_not_shuffle_every_post_keyword_pair(spark, capsys):
    rows = [
        (n, f"the same old news own{n % 50}", f"k{n % 50}", "train")
        for n in range(5000)
    ]
    posts = make_df(
        spark, rows, "status_id bigint, text string, keyword string, data_split string"
    )
    scored = post_keywords.score(materialize(post_keywords.train(posts)), posts)
    assert [row.predicted == row.keyword for row in scored.collect()] == [True] * len(
        rows
    )
    scored.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 5 * len(rows)


@pytest.mark.parametrize(("block_bytes", "step_values"), [(2**24, 2**18), (200, 40)])
def test_each_post_gets_the_highest_scoring_keyword(
    spark, monkeypatch, block_bytes, step_values
):
    monkeypatch.setattr(post_keywords, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(post_keywords, "_STEP_VALUES", step_values)
    rng = random.Random(3)
    texts = [
        " ".join(f"wé{int(300 ** rng.random())}" for _ in range(n % 6))
        for n in range(400)
    ]
    rows = [
        (n, text, rng.choice("abcdeézy"), "train" if n % 2 else "test")
        for n, text in enumerate(texts)
    ]
    rows += [
        (-1, "tied", "tié", "train"),
        (-2, "tied", "tiz", "train"),
        (-3, "unknown", None, "unlabelled"),
    ]
    posts = make_df(
        spark, rows, "status_id bigint, text string, keyword string, data_split string"
    )
    model = materialize(post_keywords.train(posts))
    weights = model.collect()

    def predict_keyword(text):
        matched_weights = [
            weight for weight in weights if weight.word in ("", *text.split())
        ]
        known_word_count = len({weight.word for weight in matched_weights}) - 1
        scores = {
            weight.keyword: known_word_count * weight.cost for weight in matched_weights
        }
        for weight in matched_weights:
            scores[weight.keyword] += weight.lift
        return min(scores, key=lambda keyword: (-round(scores[keyword], 9), keyword))

    predicted = collect_rows(
        post_keywords.score(model, posts), "status_id", "predicted"
    )
    assert sorted(predicted) == sorted(
        (n, predict_keyword(text)) for n, text, *_ in rows
    )


@pytest.fixture
def run_folder(spark, tmp_path):
    """Use ``tmp_path`` as the shared folder and yield a function that finds a subfolder by its unique name."""
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            yield lambda name: str(*tmp_path.rglob(name))


def test_stored_centroids_match_segments(spark, awkward_dir, run_folder):
    segmented = learning.cluster_authors(spark, awkward_dir)
    stored_centroids = collect_rows(spark.read.parquet(run_folder("centres")))
    assert len(stored_centroids) == 6
    assert_same_rows(
        stored_centroids,
        collect_rows(author_segments.compute_segment_centroids(segmented)),
    )


@pytest.mark.parametrize(
    ("plan", "quality"),
    [
        (learning.classify_automated_accounts, bots.quality),
        (learning.predict_post_keyword, post_keywords.quality),
        (learning.predict_retweets, retweets.quality),
    ],
)
def test_stored_quality_report_matches_recomputed_metrics(
    spark, awkward_dir, run_folder, plan, quality
):
    expected = quality(plan(spark, awkward_dir))
    assert_same_rows(
        collect_rows(spark.read.schema(expected.schema).json(run_folder("quality"))),
        collect_rows(expected),
    )
