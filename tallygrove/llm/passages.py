"""Featurize texts as bags of passages, using hashed words, character class frequencies and repetition rates."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrove.llm.batches import (
    get_string_buffers,
    combine_hashes,
    hash_words,
    positions_within_runs,
    split_words,
    offsets_from_counts,
)

PASSAGE_WORDS = 32
# Words are hashed to buckets 1 and up; bucket 0 is reserved for padding short passages.
WORD_BUCKETS = 2**14

# Byte classes: each punctuation mark, lowercase, uppercase, digits and non-ASCII. Class 0 holds control characters.
_CHAR_CLASSES = [
    *[[ord(char)] for char in string.punctuation],
    *[
        list(chars.encode())
        for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ],
    list(range(128, 256)),
]
_BYTE_CLASS_TABLE = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ]
)
_NUM_BYTE_CLASSES = len(_CHAR_CLASSES) + 1
_NUM_WORD_LENGTH_BINS = 12

NUM_FEATURES = _NUM_BYTE_CLASSES + _NUM_WORD_LENGTH_BINS + 4
PASSAGE_DTYPE = np.dtype(
    [("features", np.float16, NUM_FEATURES), ("words", np.uint16, PASSAGE_WORDS)]
)


@dataclass(frozen=True)
class Bags:
    """The concatenated passages of a batch of texts. ``sizes`` holds each text's passage count, which is at least one."""

    sizes: np.ndarray
    features: np.ndarray
    words: np.ndarray

    def pack(self) -> list[bytes]:
        """Serialize each text's passages to bytes."""
        records = np.rec.fromarrays([self.features, self.words], dtype=PASSAGE_DTYPE)
        return [bag.tobytes() for bag in np.split(records, np.cumsum(self.sizes)[:-1])]

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> "Bags":
        records = np.frombuffer(b"".join(packed), PASSAGE_DTYPE)
        sizes = np.array([len(bag) // PASSAGE_DTYPE.itemsize for bag in packed])
        return cls(sizes, records["features"], records["words"])


def featurize_passages(texts: pa.Array) -> Bags:
    """Featurize each text in even passages of up to ``PASSAGE_WORDS`` words. A blank text yields one empty passage."""
    words, word_counts = split_words(texts)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    passage_ids = (
        offsets_from_counts(passage_counts)[text_ids]
        + positions_within_runs(word_counts)
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )
    passage_lengths = np.bincount(passage_ids, minlength=passage_counts.sum())

    def compute_frequencies(
        row_ids: np.ndarray, class_ids: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_classes + class_ids,
            minlength=passage_counts.sum() * num_classes,
        ).reshape(-1, num_classes)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    word_bytes, offsets = get_string_buffers(words)
    word_lengths = np.diff(offsets)
    hashes = hash_words(pc.ascii_lower(pc.ascii_rtrim(words, ".,;:")))
    prev_hashes = np.where(
        positions_within_runs(word_counts) > 0, np.roll(hashes, 1), np.uint64(0)
    )
    repetition_masks = (
        hashes == prev_hashes,
        _is_duplicated(combine_hashes(hashes, passage_ids.astype(np.uint64))),
        _is_duplicated(
            combine_hashes(
                combine_hashes(prev_hashes, hashes), text_ids.astype(np.uint64)
            )
        ),
    )
    features = np.column_stack(
        [
            np.sqrt(
                compute_frequencies(
                    np.repeat(passage_ids, word_lengths),
                    _BYTE_CLASS_TABLE[word_bytes],
                    _NUM_BYTE_CLASSES,
                )
            ),
            compute_frequencies(
                passage_ids,
                np.minimum(word_lengths, _NUM_WORD_LENGTH_BINS) - 1,
                _NUM_WORD_LENGTH_BINS,
            ),
            *[
                compute_frequencies(passage_ids, mask, 2)[:, 1]
                for mask in repetition_masks
            ],
            passage_lengths / PASSAGE_WORDS,
        ]
    )
    buckets = np.zeros((passage_counts.sum(), PASSAGE_WORDS), np.uint16)
    buckets[passage_ids, positions_within_runs(passage_lengths)] = hashes % np.uint64(
        WORD_BUCKETS - 1
    ) + np.uint64(1)
    return Bags(passage_counts, features, buckets)


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    equals_next = np.diff(keys[order]) == 0
    duplicate_mask = np.zeros(len(keys), bool)
    duplicate_mask[order[:-1][equals_next]] = duplicate_mask[order[1:][equals_next]] = (
        True
    )
    return duplicate_mask
