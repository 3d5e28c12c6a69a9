"""Daily moments of sample means, computed from draws that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    avg,
    col,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    unix_date,
    var_samp,
)
from pyspark.sql.streaming import StreamingQuery

from tallygrove.cluster import broadcast_if_small, collect_bounded, materialize
from tallygrove.functions.literals import array_literal
from tallygrove.functions.numbers import finite_or_null
from tallygrove.operators.sampling import SAMPLE_SIZE
from tallygrove.sources.versioned import PARTITION_COLUMN, VersionedTable
from tallygrove.streaming.runner import is_batch_committed, start

MAX_DAYS_PER_BATCH = 100_000

_SAMPLE_KEYS = ["experiment", "sample_id"]


def track_daily_moments(
    draws: DataFrame, output: str, size: int = SAMPLE_SIZE, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_moments``: the count, mean and variance of complete samples' means, by date of first draw.

    Samples are aggregated in streaming state, and complete ones are stored in ``samples``, partitioned by day. A late
    draw can complete a sample, push it over ``size`` or move it to an earlier day. Every day on which an updated sample
    has a draw is therefore recomputed from the stored samples, which avoids the rounding error of subtracting values.
    """
    samples_table = VersionedTable(draws.sparkSession, f"{output}/samples")
    moments_table = VersionedTable(draws.sparkSession, f"{output}/daily_moments")
    epoch_day = unix_date("sample_day")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = materialize(batch_df)
        affected_days_df = updated_df.select(explode("days")).distinct()
        affected_days = {
            day
            for (day,) in collect_bounded(
                affected_days_df, MAX_DAYS_PER_BATCH, "days in one batch"
            )
        }
        first_day = date_from_unix_date(array_min("days")).alias("sample_day")
        complete_df = updated_df.filter(col("draws") == size).select(
            *_SAMPLE_KEYS, first_day, "sample_mean"
        )
        if not is_batch_committed(samples_table, batch_id):
            keys_df = broadcast_if_small(updated_df.select(*_SAMPLE_KEYS))
            merged_df = (
                samples_table.read_partitions(affected_days, complete_df.schema)
                .join(keys_df, _SAMPLE_KEYS, "anti")
                .unionByName(complete_df)
            )
            partitioned_df = merged_df.withColumn(PARTITION_COLUMN, epoch_day).hint(
                "rebalance", PARTITION_COLUMN
            )
            samples_table.replace_partitions(
                affected_days, partitioned_df, batch=batch_id
            )
        moments_df = (
            samples_table.read_partitions(affected_days, complete_df.schema)
            .groupBy("experiment", "sample_day")
            .agg(
                count("*").alias("samples"),
                avg("sample_mean").alias("mean_of_means"),
                var_samp("sample_mean").alias("variance_of_means"),
            )
        )
        unchanged_df = moments_table.read_or_empty(moments_df.schema).filter(
            ~array_contains(array_literal(affected_days, "int"), epoch_day)
        )
        moments_table.replace(unchanged_df.unionByName(moments_df), batch=batch_id)

    draw_value = finite_or_null(col("draw_value"))
    running_stats_df = draws.groupBy(*_SAMPLE_KEYS).agg(
        count(draw_value).alias("draws"),
        avg(draw_value).alias("sample_mean"),
        collect_set(unix_date(col("drawn_at").cast("date"))).alias("days"),
    )
    return start(running_stats_df, output, apply_batch, moments_table, every, "update")
