"""Score string randomness by the likelihood ratio of two character-level Markov chains: random strings vs identifiers."""

import math
import re
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    position,
    regexp_extract_all,
    transform,
)

from tallygrove.functions.literals import lookup_by_index
from tallygrove.llm.arrays import indices, let, total

ALPHABET = string.ascii_letters + string.digits + "+/_-"
SMOOTHING = 0.5


def _encode_transitions(value: Column) -> Column:
    """Encode each character bigram as an integer. Characters outside ``ALPHABET`` are skipped."""
    chars = regexp_extract_all(value, lit(f"[{re.escape(ALPHABET)}]"), 0)
    return let(
        transform(chars, lambda char: position(char, lit(ALPHABET)) - 1),
        lambda codes: transform(
            indices(F.size(codes) - 1),
            lambda i: codes[i] * len(ALPHABET) + codes[i + 1],
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings to ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model on the transition counts of ``(sample, is_random)`` rows, ignoring rows with a null.

        Only the aggregated counts are collected to the driver. If either class is missing, every log ratio is 0.
        """
        transitions = samples.select(
            "is_random", explode(_encode_transitions(col("sample"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][transition] = count
        if not all(counts.values()):
            return cls((0.0,) * len(ALPHABET) ** 2)
        log_probs = zip(
            _compute_log_probabilities(counts[True]),
            _compute_log_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(random_logp - identifier_logp, 4)
                for random_logp, identifier_logp in log_probs
            )
        )

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the mean log ratio in nats per transition, or 0 if there are none. Positive values suggest randomness."""
        return let(
            transform(
                _encode_transitions(value),
                lambda transition: lookup_by_index(
                    self.log_ratios, transition, "double"
                ),
            ),
            lambda ratios: total(ratios) / greatest(F.size(ratios), lit(1)),
        )


def _compute_log_probabilities(counts: Counter) -> list[float]:
    size = len(ALPHABET)
    row_totals = [
        sum(counts[src * size + dst] + SMOOTHING for dst in range(size))
        for src in range(size)
    ]
    return [
        math.log((counts[transition] + SMOOTHING) / row_totals[transition // size])
        for transition in range(size * size)
    ]
