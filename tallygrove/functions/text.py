"""Column expressions for tokenizing and cleaning free text.

Modelling splits text into *tokens* at word boundaries and filters out uninformative ones. Word counts instead
*clean* the text with a list of transforms and split the result on whitespace.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tallygrove.functions.literals import array_literal
from tallygrove.functions.stemming import stem

type Transform = Callable[[Column], Column]

# Java lookbehinds count UTF-16 code units; {1,2} lets them match a surrogate pair.
_WORD_SEGMENT = r"[\p{L}\p{M}\p{N}_]++"
_MID_LETTER_PUNCTUATION = r"['’.](?=\p{L})(?<=\p{L}{1,2}.)"
_MID_NUMBER_PUNCTUATION = r"[.,](?=\p{N})(?<=\p{N}{1,2}.)"
_TOKEN = f"{_WORD_SEGMENT}(?:(?:{_MID_LETTER_PUNCTUATION}|{_MID_NUMBER_PUNCTUATION}){_WORD_SEGMENT})*+"
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

STATUS_KEPT = "kept"


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens. ``can't`` and ``1,200.00`` are one token each; ``e-mail`` is two."""
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def classify_token(token: Column, stop_words: Sequence[str]) -> Column:
    """Return a token's drop reason (``stop_word``, ``redacted`` or ``digit``, checked in that order), or ``kept``."""
    return (
        when(array_contains(array_literal(stop_words), token), "stop_word")
        .when(token.contains("xx"), "redacted")
        .when(token.rlike(r"\p{Nd}"), "digit")
        .otherwise(STATUS_KEPT)
    )


def kept_tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Tokenize text and filter out stop words, redactions and tokens containing digits."""
    return F.filter(
        tokens(text), lambda token: classify_token(token, stop_words) == STATUS_KEPT
    )


def stems(text: Column, stop_words: Sequence[str]) -> Column:
    """Return the stems of the tokens that remain after filtering."""
    return F.transform(kept_tokens(text, stop_words), stem)


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters without replacing them with spaces."""
    return regexp_replace(text, r"\p{Punct}", "")


def remove_words(text: Column, words: Iterable[str]) -> Column:
    """Remove ``words`` where not adjacent to a Unicode letter, mark or number, preferring the longest match."""
    sorted_words = sorted(
        set(words) - {""}, key=lambda word: (word[0], -len(word), word)
    )
    if not sorted_words:
        return text
    # Group alternatives by first letter so the regex engine does not try every word at every position.
    alternatives = "|".join(
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first_char, group in groupby(sorted_words, key=lambda word: word[0])
    )
    return regexp_replace(
        text,
        f"(?<!{_WORD_CHARACTER}{{1,2}})(?:{alternatives})(?!{_WORD_CHARACTER})",
        "",
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, omitting empty strings."""
    return regexp_extract_all(text, lit(r"\S++"), 0)


def apply_transforms(text: Column, transforms: Iterable[Transform]) -> Column:
    """Apply the given transforms in order."""
    return reduce(lambda acc, transform: transform(acc), transforms, text)


def build_cleaning_transforms(stop_words: Sequence[str]) -> list[Transform]:
    """Build transforms to lowercase, strip punctuation and remove stop words. This order keeps ``Don't`` as ``dont``."""
    return [lower, strip_punctuation, partial(remove_words, words=stop_words)]


def cleaned_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Apply the standard cleaning transforms and split the result into words."""
    return split_words(apply_transforms(text, build_cleaning_transforms(stop_words)))


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case. Returns null for null text."""
    return lower(text).contains(substring.lower())
