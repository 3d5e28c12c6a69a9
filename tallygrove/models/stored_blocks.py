"""Training examples stored as matrix blocks, for algorithms that make many passes over the data.

Transferring rows from Spark to Python costs far more than aggregating them there, so they are converted only once.
Later passes read a few binary records, each holding thousands of examples in the smallest dtype that fits.
"""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrove.cluster import materialize
from tallygrove.models.nodes import Block, iter_blocks

_RECORD_BYTES = 8 * 1024**2


def store_blocks(examples_df: DataFrame) -> DataFrame:
    """Materialize ``(key, fold, label, features)`` as binary blocks for ``read_blocks``, preserving partitioning."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            chunk_size = max(
                1, _RECORD_BYTES // sum(column[:1].nbytes for column in block)
            )
            for start in range(0, len(block.key), chunk_size):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(
                                [column[start : start + chunk_size] for column in block]
                            )
                        ]
                    }
                )

    return materialize(
        examples_df.select(*Block._fields).mapInArrow(serialize_blocks, "block binary")
    )


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks in one partition of a DataFrame created by ``store_blocks``."""
    return (
        Block(*pickle.loads(record.as_buffer()))
        for batch in batches
        for record in batch["block"]
    )
