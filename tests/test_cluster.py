"""Tests for the broadcast size check."""

import pytest

from tallygrove.cluster import (
    BROADCAST_CONFIG_KEY,
    fits_broadcast,
    materialize_iteration,
)

NESTED_TYPE_EXPRESSIONS = [
    "text",
    "array(text)",
    "struct(text)",
    "array(struct(array(text)))",
    "map(1, text)",
    "map(text, 1)",
]


@pytest.mark.parametrize("nested", NESTED_TYPE_EXPRESSIONS)
def test_strings_count_toward_broadcast_limit_at_any_nesting_level(
    spark, configured, nested
):
    def make_df(length):
        texts_df = spark.range(2).selectExpr("id", f"repeat('x', {length}) AS text")
        return texts_df.selectExpr(f"if(id = 0, NULL, {nested}) AS value")

    with configured({BROADCAST_CONFIG_KEY: "1000"}):
        assert fits_broadcast(make_df(500))
        assert not fits_broadcast(make_df(1500))
        assert fits_broadcast(make_df(1500).limit(0))


def test_size_estimates_do_not_compound_across_iterations(spark):
    state_df = spark.range(5)
    for _ in range(8):
        state_df = materialize_iteration(state_df.join(state_df.select("id"), "id"))
    assert sorted(state_df.collect()) == [(n,) for n in range(5)]
    assert "8.0 EiB" in state_df._jdf.queryExecution().stringWithStats()
