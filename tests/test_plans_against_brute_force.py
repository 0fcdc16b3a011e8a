"""Tests for plans with no exact SQL equivalent: approximate, nondeterministic and iterative algorithms."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tagtide.plans import (
    authors,
    consuming,
    hashtags,
    messages,
    monitoring,
    sql,
    windows,
)
from tests import awkward_tables, brute_force
from tests.brute_force import collect_sets_by_key
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    collect_rows,
    run_sql,
    select,
)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_deduplication_emits_one_source_message_per_post(spark, data_dir):
    query = "SELECT id, partition_id, log_offset, event_time, user_id, text FROM json_posts WHERE id IS NOT NULL"
    source_rows = set(select(data_dir, "json_posts", query))
    result = collect_rows(consuming.deduplicate_posts_stream(spark, data_dir))
    assert set(result) <= source_rows
    assert sorted(row[0] for row in result) == sorted({row[0] for row in source_rows})


def test_bounded_deduplication_drops_only_duplicates_and_late_rows(spark, data_dir):
    query = "SELECT logged_at::DATE, (id, event_time, text) FROM json_posts WHERE id IS NOT NULL AND event_time IS NOT NULL"
    on_time_posts, max_event_times = set(), []
    for _, batch in sorted(
        collect_sets_by_key(select(data_dir, "json_posts", query)).items()
    ):
        on_time_posts |= {
            post
            for post in batch
            if len(max_event_times) < 2
            or post[1] > max(max_event_times[:-1]) - timedelta(minutes=7)
        }
        max_event_times.append(max(post[1] for post in batch))
    result = collect_rows(consuming.deduplicate_recent_stream(spark, data_dir))
    assert set(result) <= on_time_posts
    assert sorted(row[:2] for row in result) == sorted(
        {post[:2] for post in on_time_posts}
    )


def test_repaired_records_match_corresponding_json_posts(spark, large_sample_dir):
    query = "SELECT id, (text, doc ->> '$.user.description') FROM json_posts WHERE user_id IS NOT NULL"
    json_posts_by_id = collect_sets_by_key(
        select(large_sample_dir, "json_posts", query)
    )
    repaired = collect_rows(
        messages.repair_delimited_records(spark, large_sample_dir),
        "tweet_id",
        "text",
        "user_description",
    )
    ((num_with_extra_fields,),) = select(
        large_sample_dir,
        "split_messages",
        "SELECT count(*) FROM split_messages WHERE len(f) > 19",
    )
    # On the delimited topic, some texts are truncated with an ellipsis and some have an extra leading word.
    comparable = [
        row
        for row in repaired
        if row[0] in json_posts_by_id and not row[1].endswith("…")
    ]
    assert len(repaired) >= 0.9 * num_with_extra_fields and comparable
    for post_id, text, description in comparable:
        assert json_posts_by_id[post_id] & {
            (text, description),
            (text.partition(" !& ")[2], description),
        }


def test_typo_candidates_match_brute_force(spark, data_dir):
    post_counts = Counter(
        tag
        for (tag,) in select(
            data_dir, "current_posts", "SELECT unnest(tags) FROM current_posts"
        )
    )
    keywords = {keyword for (keyword,) in select(data_dir, "keywords", "FROM keywords")}
    expected = [
        (keyword, tag, distance, post_counts[keyword], count)
        for keyword in keywords
        for tag, count in post_counts.items()
        if tag not in keywords and count >= max(3, 10 * post_counts[keyword])
        if (distance := brute_force.edit_distance(keyword, tag)) <= 2
    ]
    assert expected
    assert_same_rows(
        collect_rows(hashtags.keyword_typo_candidates(spark, data_dir)), expected
    )


def test_influence_is_within_one_percent_of_converged_pagerank(spark, data_dir):
    query = "SELECT user_id, in_reply_to_user_id, 1 FROM current_posts WHERE user_id <> in_reply_to_user_id"
    replies = select(data_dir, "current_posts", query)
    replies_received = Counter(target for _, target, _ in replies)
    result = collect_rows(authors.author_influence_rank(spark, data_dir))
    assert {user: score for user, score, _ in result} == pytest.approx(
        brute_force.page_rank(replies), rel=0.01
    )
    assert sum(score for _, score, _ in result) == pytest.approx(1)
    assert all(count == replies_received[user] for user, _, count in result)


def test_reply_components_match_brute_force(spark, data_dir):
    edges = select(
        data_dir,
        "current_posts",
        "SELECT user_id, coalesce(in_reply_to_user_id, user_id) FROM current_posts",
    )
    expected = [
        (user, min(component), len(component))
        for user, component in brute_force.connected_components(edges).items()
    ]
    assert_same_rows(collect_rows(authors.reply_components(spark, data_dir)), expected)


def test_window_author_estimates_are_within_tolerance(spark, data_dir):
    query = "SELECT window_start, window_end, lang, count(*), count(DISTINCT user_id) FROM windowed_posts GROUP BY ALL"
    exact_counts = {
        row[:4]: row[4] for row in select(data_dir, "windowed_posts", query)
    }
    result = collect_rows(windows.approx_window_authors(spark, data_dir))
    assert_same_rows([row[:4] for row in result], list(exact_counts))
    assert all(
        is_within_tolerance(row[4], exact_counts[row[:4]], 0.1, 0) for row in result
    )


def test_follower_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = "SELECT lang, list_sort(list(followers_count)) FROM json_posts WHERE followers_count IS NOT NULL GROUP BY lang"
    follower_counts = dict(select(data_dir, "json_posts", query))
    result = collect_rows(authors.approx_follower_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(lang, len(v), v[0], v[-1]) for lang, v in follower_counts.items()],
    )
    for lang, size, _, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in follower_counts[lang]
            assert (
                bisect_left(follower_counts[lang], estimate)
                <= (quantile + 0.002) * size + 1
            )
            assert (
                bisect_right(follower_counts[lang], estimate)
                >= (quantile - 0.002) * size - 1
            )


def test_hashtag_heavy_hitters_are_within_error_bounds(spark, data_dir):
    tag_counts = Counter(
        tag
        for (tag,) in select(
            data_dir, "json_posts", "SELECT unnest(tags) FROM json_posts"
        )
    )
    total = tag_counts.total()
    result = collect_rows(hashtags.approx_heavy_hashtags(spark, data_dir))
    assert {tag for tag in tag_counts if tag_counts[tag] >= 0.005 * total} <= {
        row[0] for row in result
    }
    for tag, estimate, total_uses in result:
        assert total_uses == total
        assert tag_counts[tag] >= 0.004 * total
        assert 0 <= tag_counts[tag] - estimate <= 0.001 * total


def test_audience_overlap_estimates_are_within_tolerance(spark, data_dir):
    audiences = collect_sets_by_key(
        select(
            data_dir, "deliveries", "SELECT unnest(tracked), user_id FROM deliveries"
        )
    )
    result = collect_rows(hashtags.approx_keyword_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audiences), 2))
    for a, b, size_a, size_b, overlap in result:
        assert is_within_tolerance(
            size_a, len(audiences[a]), 0.05, 2
        ) and is_within_tolerance(size_b, len(audiences[b]), 0.05, 2)
        assert abs(overlap - len(audiences[a] & audiences[b])) <= max(
            0.05 * len(audiences[a] | audiences[b]), 2
        )


def test_rolling_author_estimates_are_within_tolerance(spark, data_dir):
    daily_authors = collect_sets_by_key(
        select(
            data_dir,
            "deliveries",
            "SELECT lang, created_at::DATE, user_id FROM deliveries",
        )
    )
    result = collect_rows(authors.approx_rolling_authors(spark, data_dir))
    assert_same_rows([row[:2] for row in result], list(daily_authors))
    for lang, day, *estimates in result:
        for window_days, estimate in zip((1, 3, 10_000), estimates, strict=True):
            author_sets = (
                users
                for (other_lang, other_day), users in daily_authors.items()
                if other_lang == lang and 0 <= (day - other_day).days < window_days
            )
            assert is_within_tolerance(
                estimate, len(set().union(*author_sets)), 0.05, 2
            )


def test_duplicates_are_dropped_only_before_state_expires(spark, data_dir):
    query = "SELECT partition_id, log_offset, logged_at, id, text FROM json_posts WHERE id IS NOT NULL"
    source_rows = set(select(data_dir, "json_posts", query))
    result = collect_rows(consuming.deduplicate_ids_bounded_stream(spark, data_dir))
    times_by_id = collect_sets_by_key(
        (post_id, logged_at) for _, _, logged_at, post_id, _ in result
    )
    assert set(result) <= source_rows and sum(map(len, times_by_id.values())) == len(
        result
    )
    assert all(
        abs(a - b) > timedelta(minutes=7)
        for times in times_by_id.values()
        for a, b in combinations(times, 2)
    )

    max_time_by_day = dict(
        sorted((logged_at.date(), logged_at) for _, _, logged_at, *_ in source_rows)
    )
    max_time_two_batches_ago = dict(
        zip(list(max_time_by_day)[2:], max_time_by_day.values(), strict=False)
    )
    for _, _, logged_at, post_id, _ in source_rows - set(result):
        expiry_cutoff = max_time_two_batches_ago.get(logged_at.date(), datetime.min)
        assert any(
            retained_time.date() <= logged_at.date()
            and retained_time + timedelta(minutes=15) >= expiry_cutoff
            for retained_time in times_by_id[post_id]
        )


def test_progress_report_includes_every_batch(spark, data_dir):
    batches = sorted(run_sql(data_dir, sql.load_statement("batch_metrics"))[1])
    report = monitoring.stream_progress_report(spark, data_dir).orderBy("batch_id")
    assert collect_rows(
        report, "input_rows", "malformed_rows", "no_time_rows", "watermark"
    ) == [(*b[1:4], b[6]) for b in batches]
    rows = collect_dicts(report)
    assert all(
        0 < row["processing_ms"] <= row["batch_ms"] and row["rows_per_second"] > 0
        for row in rows
    )
    assert all(row["state_rows"] > 0 and row["state_bytes"] > 0 for row in rows)
    assert sum(row["removed_state_rows"] for row in rows) > 0


def test_communities_do_not_merge_when_hub_tags_cooccur(spark, tmp_path):
    tag_lists = (
        [
            ["Sea", "kelp"],
            ["sea", "reef", "reef"],
            ["sea", "kelp", "reef"],
            ["hill", "fern"],
            ["hill", "moss"],
        ]
        * 10
        + [["sea", "hill"]] * 12
        + [["alone"]] * 40
        + [["rare", "sea"], None, [], [None, ""]]
    )
    statuses = [
        {
            "status_id": status_id,
            "received_at": make_timestamp(),
            "created_at": make_timestamp(),
            "user_id": 1,
            "hashtags": tags,
        }
        for status_id, tags in enumerate(tag_lists)
    ]
    result = hashtags.hashtag_communities(
        spark, awkward_tables.write(tmp_path, statuses=statuses + statuses[:9])
    )
    assert sorted(collect_rows(result)) == [
        ("hill", 3, "fern", 10, 1.0),
        ("hill", 3, "hill", 32, 1.0),
        ("hill", 3, "moss", 10, 1.0),
        ("sea", 3, "kelp", 20, 1.0),
        ("sea", 3, "reef", 20, 1.0),
        ("sea", 3, "sea", 43, 1.0),
    ]
