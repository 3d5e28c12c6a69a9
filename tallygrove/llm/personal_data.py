"""PII detection: regex patterns find candidate spans, checksums validate them, and context words adjust their scores.

The scan is a single projection in the JVM. The patterns use possessive quantifiers and only match from the start
of a character run, which avoids quadratic backtracking and stack overflows on very long runs.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    concat,
    concat_ws,
    conv,
    isnotnull,
    least,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from tallygrove.llm.arrays import total
from tallygrove.llm.corpus import text_or_empty
from tallygrove.llm.spans import (
    find_matches,
    redacted,
    span,
    with_context,
    drop_nested_spans,
)

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
# Context words indicating that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
# Countries whose IBANs end with a full four-character group, keyed by IBAN length.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. A ``valid`` match gets the base ``score``, which ``context`` words boost."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    valid: Callable[[Column], Column] = isnotnull

    @property
    def is_certain(self) -> bool:
        """Whether a valid match reaches ``MIN_SCORE`` even with negative context."""
        return self.score - CONTEXT_WEIGHT >= MIN_SCORE


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def passes_luhn(value: Column) -> Column:
    """Validate a Luhn checksum: after doubling every second digit from the right, the digit sum mod 10 must be 0."""
    addends = transform(
        split(reverse(_extract_digits(value)), ""),
        lambda digit, index: when(index % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        ),
    )
    return total(addends.cast("array<int>")) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers,
        lit(0),
        lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number) % 97,
    )
    return remainder == 1


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: _digit_count_validator(min_digits, max_digits)(
        value
    ) & passes_luhn(value)


def _has_valid_octets(value: Column) -> Column:
    return array_max(split(value, r"\.").cast("array<double>")) <= 255


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    """Build the IBAN regex. A match ends at a partial group or at the expected length for its country."""
    country_patterns = [
        rf"(?<=(?:{countries})..)(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBANS.items()
    ]
    fallback_pattern = r"(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join([*country_patterns, fallback_pattern])})(?!\w)"


_BANK_WORDS = ("account", "bank", "iban", "transfer", "compte", "cuenta", "konto")
_CARD_WORDS = (
    "amex",
    "card",
    "credit",
    "debit",
    "mastercard",
    "visa",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telephone",
    "telefon",
    "teléfono",
    "téléphone",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "mailto"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.85,
        ("address", "host", "ip", "server"),
        _has_valid_octets,
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9])++", 0.9, _CARD_WORDS, _card_validator(16, 19)
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.85,
        _PHONE_WORDS,
        _digit_count_validator(8, 15),
    ),
    Recognizer("iban", _iban_pattern(), 0.7, _BANK_WORDS, passes_mod_97),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.3,
        _CARD_WORDS,
        _card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        _is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+].)[\x20().0-9-]{7,18}[0-9](?!\w)",
        0.3,
        _PHONE_WORDS,
        _digit_count_validator(9, 11),
    ),
)


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return valid matches scoring at least ``MIN_SCORE``, dropping low-confidence types nested in another span."""
    candidates = concat(
        *[_apply_recognizer(text, recognizer) for recognizer in recognizers]
    )
    accepted_spans = F.filter(
        candidates, lambda candidate: candidate["score"] >= MIN_SCORE
    )
    return drop_nested_spans(
        accepted_spans,
        [recognizer.kind for recognizer in recognizers if recognizer.is_certain],
    )


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def score_match(match: Column) -> Column:
        context_score = _has_context_word(
            match, recognizer.context
        ) - _has_context_word(match, NEGATIVE_CONTEXT_WORDS)
        return F.round(
            least(recognizer.score + CONTEXT_WEIGHT * context_score, lit(1.0)), 2
        )

    valid_matches = F.filter(
        find_matches(text, recognizer.pattern),
        lambda match: recognizer.valid(match["value"]),
    )
    return transform(
        with_context(text, valid_matches),
        lambda match: span(match, recognizer.kind, score_match(match)),
    )


def _has_context_word(match: Column, words: Sequence[str]) -> Column:
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    return (
        concat_ws(" ", match["before"], match["after"]).rlike(pattern).cast("int")
        if words
        else lit(0)
    )


def find_personal_data(
    documents: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Return the ``doc_id``, ordered PII ``spans`` and ``redacted`` text of each row.

    Rows are processed independently, so duplicate rows and null IDs are preserved. Null or empty text has no
    spans and is returned unchanged. Spans of different types may overlap. Texts are never truncated,
    and empty input returns no rows.
    """
    spans_df = documents.select(
        "doc_id", "text", find_pii_spans(text_or_empty(), recognizers).alias("spans")
    )
    return spans_df.select(
        "doc_id", "spans", redacted(col("text"), col("spans")).alias("redacted")
    )
