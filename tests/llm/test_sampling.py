from tagtide.llm.sampling import bounded_sample


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(50_000, numPartitions=n).toDF("doc_id") for n in (1, 16)
    )
    sample = bounded_sample(single_partition_df, 300).collect()
    assert len(sample) == 300
    assert (
        sample
        == bounded_sample(multi_partition_df, 300).collect()
        == bounded_sample(multi_partition_df, 60_000).collect()[:300]
    )
