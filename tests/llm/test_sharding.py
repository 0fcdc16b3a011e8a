import zlib
from collections import defaultdict

import pytest

from tagtide.llm import plans
from tagtide.llm.sharding import rendezvous_shard, with_placement
from tagtide.session import temporary_settings
from tests.helpers import get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_rows, make_documents_df

NUM_KEYS = 60_000


def compute_reassignment_fractions(spark, old_weights, new_weights):
    grouped = spark.range(NUM_KEYS).groupBy(
        rendezvous_shard("id", old_weights), rendezvous_shard("id", new_weights)
    )
    return {
        (old, new): count / NUM_KEYS
        for old, new, count in grouped.count().collect()
        if old != new
    }


def assert_contiguous_positions(placements):
    positions_by_shard = defaultdict(list)
    for shard, position in placements:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(rendezvous_shard("id", [1, 0, 2.5, 6.5]))
        .count()
        .collect()
    )
    assert {
        shard: count / NUM_KEYS for shard, count in counts.items()
    } == pytest.approx({0: 0.1, 2: 0.25, 3: 0.65}, 0.05)


def test_adding_shard_reassigns_minimal_fraction_of_keys(spark):
    reassigned_fractions = compute_reassignment_fractions(spark, [1] * 8, [1] * 9)
    assert {new for _, new in reassigned_fractions} == {8}
    assert sum(reassigned_fractions.values()) == pytest.approx(1 / 9, 0.05)


def test_keys_move_only_from_removed_shard_or_to_upweighted_shard(spark):
    assert {
        old
        for old, _ in compute_reassignment_fractions(spark, [1, 1, 1, 1], [1, 0, 1, 1])
    } == {1}
    assert {
        new
        for _, new in compute_reassignment_fractions(spark, [1, 1, 1, 1], [1, 1, 3, 1])
    } == {2}


def test_shards_edge_case_rows(spark):
    sharded_df = with_placement(
        make_documents_df(spark, make_edge_case_rows()), [1, 2, 1]
    )
    rows = sharded_df.collect()
    assert sharded_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert len(rows) == len(make_edge_case_rows())
    assert len({row.placement.shard for row in rows if row.doc_id == 40}) == 1
    assert {row.placement_lane for row in rows} == {"my placement_lane"}
    assert_contiguous_positions(row.placement for row in rows)
    assert with_placement(make_documents_df(spark, []), [1]).collect() == []


def test_hot_key_rows_are_numbered_across_multiple_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr("id AS doc_id", "'one' AS source")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            with_placement(skewed_df, [1, 1], key="source")
            .selectExpr("placement", "spark_partition_id()")
            .collect()
        )
    assert len({placement.shard for placement, _ in rows}) == 1
    assert len({partition_id for _, partition_id in rows}) > 2
    assert_contiguous_positions(placement for placement, _ in rows)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard("id", weights)


def test_shards_sample_documents_without_python_udfs(spark, sample_dir, sample_texts):
    result_df = plans.assign_shards(spark, sample_dir)
    rows = result_df.collect()
    contents = [(doc_id, text.encode()) for doc_id, text in sample_texts]
    assert sorted(row[:4] for row in rows) == [
        (i, len(text) + 1, zlib.crc32(text), "key") for i, text in contents
    ]
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
