"""Test graph algorithms, frequent pairs, fuzzy joins and running aggregates against brute force on random inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import col, desc, expr, floor

from tagtide.operators import graphs, skew
from tagtide.operators.cooccurrence import frequent_pairs
from tagtide.operators.page_rank import page_rank
from tagtide.operators.similarity import edit_distance_join
from tagtide.plans import authors, monitoring, sql
from tagtide.session import temporary_settings
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, collect_rows, run_sql


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def many_chunks(spark):
    """Disable AQE partition coalescing so that small inputs span many shuffle partitions, as large ones do."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "37",
    }
    with temporary_settings(spark, settings):
        yield


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain_rows = [("x", node, node - 1 if node else None) for node in range(1100)]
    cyclic_rows = [("y", node, (node + 1) % 64) for node in range(70)] + [("y", 99, 99)]
    result_df = graphs.find_roots(
        make_df(
            spark, chain_rows + cyclic_rows, "scope string, node bigint, parent bigint"
        ),
        ["scope"],
    )
    expected = [("x", node, 0, node) for _, node, _ in chain_rows] + [
        ("y", node, None, None) for _, node, _ in cyclic_rows
    ]
    assert_same_rows(
        collect_rows(result_df, "scope", "node", "root", "depth"), expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark, draw):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [tuple(draw.sample(range(1000, 1400), 2)) for _ in range(200)]
    result_df = graphs.connected_components(
        make_df(spark, [*edges, *edges[:5], (7, 7), (5000, 5000)], "a bigint, b bigint")
    )
    components = brute_force.collect_sets_by_key(
        collect_rows(result_df, "root", "node")
    ).values()
    assert {frozenset(component) for component in components} == set(
        brute_force.connected_components(edges).values()
    )


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_page_rank_handles_hub_dangling_nodes_and_closed_cycles(spark, draw, damping):
    weights = {(node, 0): 3 for node in range(1, 150)} | {
        tuple(draw.sample(range(1, 200), 2)): 1 for _ in range(200)
    }
    weights |= {(300 + node, 300 + (node + 1) % 4): 1 for node in range(4)} | {
        (5, 300): 9,
        (400, 401): 1,
        (401, 400): 2,
    }
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    result_df = page_rank(
        make_df(spark, edges, "source bigint, target bigint, weight bigint"),
        damping,
        tolerance=0.005,
    )
    assert dict(collect_rows(result_df, "node", "score")) == pytest.approx(
        brute_force.page_rank(edges, damping), rel=0.005
    )


def test_frequent_pairs_are_exact_for_small_and_large_itemsets(spark, draw):
    itemset_counts = Counter(
        tuple(sorted(draw.sample(range(60), draw.choice([0, 1, 2, 2, 4, 5, 23]))))
        for _ in range(40)
    )
    itemset_counts[tuple(range(100, 120))] = 1
    item_counts = Counter(item for items in itemset_counts.elements() for item in items)
    pair_counts = Counter(
        pair for items in itemset_counts.elements() for pair in combinations(items, 2)
    )
    result_df = frequent_pairs(
        make_df(spark, list(itemset_counts.items()), "items array<int>, weight bigint"),
        3,
        short_set=4,
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert expected
    assert_same_rows(
        collect_rows(result_df, "a", "b", "together", "count_a", "count_b"), expected
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_finds_all_matching_pairs(spark, max_distance):
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("a𝒷", repeat=length)
    ]
    left_df, right_df = (
        make_df(spark, [(word,) for word in words], f"{name} string")
        for name in ("left", "right")
    )
    distances = (
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(words, words)
    )
    expected = {pair for pair in distances if pair[2] <= max_distance}
    assert sorted(
        collect_rows(
            edit_distance_join(left_df, "left", right_df, "right", max_distance)
        )
    ) == sorted(expected)


def test_running_max_and_row_number_span_partitions(spark, draw, many_chunks):
    values = [step + draw.randrange(200) for step in range(1000)]
    df = make_df(spark, list(enumerate(values)), "step int, value int")
    result_df = skew.with_global_row_number(
        skew.with_running_max(df, ["step"], "value", "peak"), [desc("step")], "position"
    )
    assert collect_rows(result_df.orderBy("step"), "peak", "position") == list(
        zip(accumulate(values, max), range(1000, 0, -1), strict=True)
    )


def test_running_sum_supports_partitioning_by_coarser_sort_key(
    spark, draw, many_chunks
):
    values = [draw.choice([None, 1, 50]) for _ in range(1000)]
    df = make_df(spark, list(enumerate(values)), "step int, value int")
    result_df = skew.with_running_sum(
        df, ["step"], "value", "total", cut_by=[floor(col("step") / 30)]
    )
    assert [row.total for row in result_df.orderBy("step").collect()] == list(
        accumulate(v or 0 for v in values)
    )


@pytest.mark.parametrize(
    "plan", [authors.author_profile_history, monitoring.watermark_delay_report]
)
def test_results_are_independent_of_partition_boundaries(
    spark, plan, data_dir, many_chunks
):
    assert_same_rows(
        collect_rows(plan(spark, data_dir)),
        run_sql(data_dir, sql.load_statement(plan.__name__))[1],
    )


def test_explode_range_emits_all_values_across_blocks(spark):
    ranges = [(1, 1), (2, 4), (5, 12)]
    result_df = skew.explode_range(
        make_df(spark, ranges, "first int, last int"),
        col("first"),
        col("last"),
        "n",
        block=3,
    )
    assert sorted(collect_rows(result_df)) == [
        (first, last, n) for first, last in ranges for n in range(first, last + 1)
    ]


def test_frequent_values_is_bounded_and_includes_hot_key(spark):
    keys_df = spark.range(30_000).select(
        expr("CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id END").alias("key")
    )
    frequent_keys = skew.frequent_values(keys_df, "key")
    assert -7 in frequent_keys and len(frequent_keys) <= 100
