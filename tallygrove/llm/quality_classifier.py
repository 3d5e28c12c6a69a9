"""Quality classifier trained on document-level labels, using attention over all passages of a document.

Executors extract passage features from a bounded sample, and a single task trains a small network on them.
Scoring is then one pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, lit, xxhash64

from tallygrove.cluster import materialize
from tallygrove.llm.attention import Weights, forward, init_weights, train
from tallygrove.llm.batches import iter_chunk_slices
from tallygrove.llm.corpus import bounded_sample
from tallygrove.llm.passages import PASSAGE_DTYPE, featurize_passages

MIN_SCORE = 0.3


@dataclass(frozen=True)
class TrainingSettings:
    """Training parameters. Whole labelled documents are sampled in seeded hash order until either limit is reached."""

    max_documents: int = 10_000
    max_passages: int = 200_000
    steps: int = 400
    seed: int = 1


@dataclass(frozen=True)
class QualityClassifier:
    weights: Weights

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "QualityClassifier":
        """Train a classifier to predict ``labels_df.quality`` (0 or 1) from document text, joined on ``doc_id``.

        Label rows containing nulls are dropped, and multiple labels for a document are averaged. For duplicate
        IDs, the lexicographically smallest text is used. If no document has a label, every score is 0.5.
        """
        mean_labels_df = (
            labels_df.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        sample_df = bounded_sample(
            materialize(mean_labels_df),
            ["doc_id"],
            settings.max_documents,
            settings.seed,
        )
        labelled_df = documents_df.select("doc_id", "text").join(
            broadcast(sample_df), "doc_id"
        )
        texts_df = labelled_df.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        sample_key = xxhash64(lit(settings.seed), "doc_id").alias("draw")
        passages = arrow_udf(_featurize_and_pack, "binary")("text").alias("passages")
        examples_df = _sample_within_budget(
            materialize(texts_df.select(sample_key, "label", passages)),
            settings.max_passages,
        )
        return cls(_train_weights(examples_df, settings.steps, settings.seed))

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, based only on the full text. Null is scored as empty text."""
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = [
                forward(weights, featurize_passages(texts[chunk])).probability
                for chunk in iter_chunk_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]).round(9))

        return arrow_udf(predict_proba, "double")(text)

    def keep_good(
        self, documents_df: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows whose text scores at least ``min_score``.

        Texts are never truncated. Duplicate rows are all kept or all dropped, and empty input returns no rows.
        """
        return documents_df.filter(self.score(col("text")) >= min_score)


def _featurize_and_pack(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            bag
            for chunk in iter_chunk_slices(texts)
            for bag in featurize_passages(texts[chunk]).pack()
        ],
        pa.binary(),
    )


def _sample_within_budget(examples_df: DataFrame, max_passages: int) -> DataFrame:
    """Select examples by ascending ``draw`` up to ``max_passages`` in total, skipping any that alone exceed it."""
    passage_count = length("passages") / PASSAGE_DTYPE.itemsize
    examples_df = examples_df.filter(passage_count <= max_passages)
    sizes = sorted(examples_df.select("draw", passage_count).collect())
    num_selected = np.searchsorted(
        np.cumsum([count for _, count in sizes]), max_passages, side="right"
    )
    return (
        examples_df.filter(col("draw") <= sizes[num_selected - 1].draw)
        if sizes
        else examples_df
    )


def _train_weights(examples_df: DataFrame, steps: int, seed: int) -> Weights:
    """Train in a single task so the driver collects only the weights. Empty input returns the initial weights."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        if rows:
            _, labels, bags = zip(*rows)
            fitted = train(bags, np.array(labels), steps, seed)
            yield pa.record_batch(
                {
                    "name": list(fitted),
                    "values": [values.tobytes() for values in fitted.values()],
                }
            )

    weights = init_weights(seed)
    for name, values in (
        examples_df.repartition(1)
        .mapInArrow(train_partition, "name string, values binary")
        .collect()
    ):
        weights[name][...] = np.frombuffer(values).reshape(weights[name].shape)
    return weights
