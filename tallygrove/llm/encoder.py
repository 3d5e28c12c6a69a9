"""Token ids of whole batches of texts inside a task."""

import json
import re
import string
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from tallygrove.llm.batches import get_string_buffers

# Together these keep a worker's cache under about 100 MB.
MAX_CACHED_PIECES = 2**21
MAX_CACHED_IDS = 6 * MAX_CACHED_PIECES
_CACHE_SLOTS = 2 * MAX_CACHED_PIECES

_ID_BYTES = 4
# Signs that a word is parted from. Angle brackets and bars are left to special tokens.
_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("<|>")))
_LETTER, _SIGN, _BREAK = 1, 2, 3
_BYTE_CLASS_TABLE = bytes(
    _LETTER * (char in string.ascii_letters)
    + _SIGN * (char in _PUNCTUATION)
    + _BREAK * (char in " \n")
    for char in map(chr, range(256))
)
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies write a visible Latin-1 byte as itself, and the other bytes in turn from U+0100 on.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_CHARS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class Encoder:
    """Gives the ids of a ``tokenizers`` definition, calling it only for pieces that it has not met before.

    A plain byte-level tokenizer never merges across the end of a word, so texts are cut there and the ids of
    the pieces are remembered. Any other tokenizer gets whole texts. Texts are never truncated or padded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        self._cache = _TokenCache(0, 0)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Each text's ids followed by ``end_id``. Null counts as empty."""
        data, text_starts = get_string_buffers(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_cut[_find_word_ends(data)] = True
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        distinct = pieces.dictionary_encode()
        id_bytes, piece_starts = get_string_buffers(
            self._packed_ids(distinct.dictionary).take(distinct.indices)
        )
        id_starts = piece_starts[np.searchsorted(cuts, text_starts)] // _ID_BYTES
        ids = np.insert(id_bytes.view(np.int32), id_starts[1:], end_id)
        return pa.ListArray.from_arrays(
            pa.array(id_starts + np.arange(len(id_starts)), pa.int32()), ids
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        as_bytes = pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, as_bytes)), np.int64
        ).reshape(-1, 2)
        entries = self._cache.find(digests)
        missing = np.flatnonzero(entries == 0)
        counts, ids = self._encode_pieces(pieces.take(missing))
        if not self._cache.has_room(counts):
            self._cache = _TokenCache(
                len(pieces), self._cache.count_ids(entries) + len(ids)
            )
            return self._packed_ids(pieces)
        entries[missing] = self._cache.add(digests[missing], counts, ids)
        return self._cache.packed_ids(entries)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all of them. A plain word skips the splitter, the costliest step."""
        is_word = pc.and_(pc.match_substring_regex(pieces, _LATIN_WORD), self._may_cut)
        merge = self._tokenizer.model.tokenize
        ends = array("q", [0])
        ids = array("i")
        for piece, is_plain in zip(
            pieces.to_numpy(zero_copy_only=False),
            is_word.to_numpy(zero_copy_only=False),
        ):
            if is_plain:
                ids.fromlist(
                    [
                        token.id
                        for token in merge(
                            charmap_decode(piece.encode(), "strict", _BYTE_CHARS)[0]
                        )
                    ]
                )
            else:
                ids.fromlist(
                    self._tokenizer.encode(piece, add_special_tokens=False).ids
                )
            ends.append(len(ids))
        return np.diff(ends), np.array(ids)


class _TokenCache:
    """Ids by 128-bit digest in flat arrays, which take a third of the memory of a ``dict`` and are searched in bulk.

    Half of a digest picks a slot, which names the last entry put there, and the other half confirms it.
    Entry 0 stands for none. The arguments reserve room beyond the usual, for the batch in hand.
    """

    def __init__(self, pieces: int, ids: int):
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._checks = np.zeros(MAX_CACHED_PIECES + pieces + 1, np.int64)
        self._starts = np.zeros(len(self._checks) + 1, np.int64)
        self._ids = np.zeros(MAX_CACHED_IDS + ids, np.int32)
        self._size = 1

    def find(self, digests: np.ndarray) -> np.ndarray:
        entries = self._slots[digests[:, 0] % _CACHE_SLOTS]
        return np.where(self._checks[entries] == digests[:, 1], entries, 0)

    def count_ids(self, entries: np.ndarray) -> int:
        return (self._starts[entries + 1] - self._starts[entries]).sum() // _ID_BYTES

    def has_room(self, counts: np.ndarray) -> bool:
        ids = self._starts[self._size] // _ID_BYTES + counts.sum()
        return self._size + len(counts) <= len(self._checks) and ids <= len(self._ids)

    def add(
        self, digests: np.ndarray, counts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        entries = self._size + np.arange(len(counts))
        first = self._starts[self._size] // _ID_BYTES
        self._slots[digests[:, 0] % _CACHE_SLOTS], self._checks[entries] = (
            entries,
            digests[:, 1],
        )
        self._starts[entries + 1] = (first + np.cumsum(counts)) * _ID_BYTES
        self._ids[first : first + len(ids)] = ids
        self._size += len(counts)
        return entries

    def packed_ids(self, entries: np.ndarray) -> pa.Array:
        """The ids of each entry as a string of bytes."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(pa.large_binary(), self._size, buffers).take(
            entries
        )


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    cut_through = re.compile(rf"[\s{re.escape(_PUNCTUATION)}]|^\w+$")
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"] or cut_through.search(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """In UTF-8 bytes, the signs that follow a Latin letter and the breaks that follow anything but white space.

    Beyond ASCII, white space takes two bytes that start with C2 or three that start with E1 to E3. Two bytes
    that start with C3 are a letter, except the signs for times and divided by.
    """
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    places = np.flatnonzero(kinds[3:] >= _SIGN)
    third_last, second_last, last = (data[shift:].take(places) for shift in range(3))
    after_space = (
        (last <= ord(" "))
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    after_letter = (kinds[2:].take(places) == _LETTER) | (
        (second_last == 0xC3) & (last != 0x97) & (last != 0xB7)
    )
    return (
        places[np.where(kinds[3:].take(places) == _SIGN, after_letter, ~after_space)]
        + 3
    )
