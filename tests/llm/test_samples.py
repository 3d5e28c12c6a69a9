"""Tests for the bounded samples used to fit models."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id

from tallygrove.llm.corpus import bounded_sample, distributed_bounded_sample


def make_numbered_documents(spark, count):
    return spark.range(count).select(
        col("id").alias("doc_id"), format_string("text %d", "id").alias("text")
    )


@pytest.mark.parametrize("count", [0, 30, 5000])
def test_distributed_sample_matches_bounded_sample(spark, count):
    documents_df = make_numbered_documents(spark, count)
    sampled_rows = distributed_bounded_sample(documents_df, 100, seed=3).collect()
    assert len(sampled_rows) == min(count, 100)
    assert sorted(sampled_rows) == sorted(
        bounded_sample(documents_df, documents_df.columns, 100, seed=3).collect()
    )


def test_distributed_sample_avoids_partition_skew(spark):
    sample_df = distributed_bounded_sample(
        make_numbered_documents(spark, 5000).coalesce(1), 400, seed=3
    )
    partition_counts_df = (
        sample_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 100


def test_distributed_sample_deduplicates_without_losing_distinct_rows(spark):
    duplicates_df = spark.range(1000).select(
        lit(None).cast("long"), lit(None).cast("string")
    )
    sampled_rows = distributed_bounded_sample(
        make_numbered_documents(spark, 5).union(duplicates_df), 10, seed=3
    ).collect()
    assert sampled_rows.count((None, None)) == 1
    assert len(sampled_rows) == 6
