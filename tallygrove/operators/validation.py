"""Row-level validation against named rules. A rule that evaluates to null counts as a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)


def is_filled(text: Column) -> Column:
    """Check whether a string contains any character other than ASCII whitespace."""
    return text.rlike(r"\S")


def _is_violated(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one ``(id, rule)`` row per rule violation."""
    violated_rules = array(
        *[when(_is_violated(condition), name) for name, condition in rules.items()]
    )
    return df.select(
        col(key).alias("id"), explode(violated_rules).alias("rule")
    ).filter(col("rule").isNotNull())


def rule_summary(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return ``(rule, checked_rows, failed_rows, passed)`` for every rule, even if the input is empty."""
    failure_counts = [
        count_if(_is_violated(condition)).alias(name)
        for name, condition in rules.items()
    ]
    counts = df.agg(count("*").alias("checked_rows"), *failure_counts)
    rule_counts = counts.unpivot("checked_rows", list(rules), "rule", "failed_rows")
    return rule_counts.select(
        "rule", "checked_rows", "failed_rows", (col("failed_rows") == 0).alias("passed")
    )
