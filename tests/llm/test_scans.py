"""Tests for PII and secret detection. All addresses, numbers and credentials are synthetic."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tallygrove.llm import queries
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.markov import ALPHABET, RandomnessModel
from tallygrove.llm.personal_data import (
    NEGATIVE_CONTEXT_WORDS,
    RECOGNIZERS,
    find_personal_data,
)
from tallygrove.llm.secret_scan import find_secrets, generate_labelled_samples
from tests.comparing import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char in string.digits]


def is_card(match, lengths=range(16, 20)):
    digits = extract_digits(match[0])[::-1]
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10)) for index, digit in enumerate(digits)
    )
    return len(digits) in lengths and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match[0])) <= 15,
    ),
}
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_FRAGMENTS = [*"@.-_+ 😀1x\n", "a@b.c", "256", "0255", "10.0.0.1", "+1 (555) 010-"]
PII_FRAGMENTS += ["4111111111111111", "4111-1111 1111-1111"]
SECRET_FRAGMENTS = [
    *'=: "é',
    "Token",
    "api_key",
    "PASSWD",
    "ſecret",
    "abc",
    "0123456789ab",
    "AKIA",
    "A1B2C3D4",
]


def reference_spans(text, rules):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def collect_spans_by_id(df):
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in df.collect()
    }


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        generate_labelled_samples(
            documents(spark, [(n, generate_text(n, 300)) for n in range(40)])
        )
    )


@pytest.fixture(params=["personal", "secret"])
def scan(request, model):
    if request.param == "personal":
        return find_personal_data, REFERENCE_PII_RULES, PII_FRAGMENTS
    return (
        (lambda df: find_secrets(df, model)),
        REFERENCE_SECRET_RULES,
        SECRET_FRAGMENTS,
    )


def test_spans_match_reference_patterns_on_fuzzed_text(spark, scan):
    scanner, rules, fragments = scan
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ]
    texts.append("".join(texts) * 2)
    spans_by_id = collect_spans_by_id(scanner(documents(spark, enumerate(texts))))
    assert {kind for kind, _, _ in spans_by_id[300]} >= set(rules)
    for doc_id, text in enumerate(texts):
        assert sorted(
            span for span in spans_by_id[doc_id] if span[0] in rules
        ) == sorted(reference_spans(text, rules))


def reference_outermost_spans(spans, preserved_kinds):
    """Drop ``(start, end, kind, score)`` spans covered by an earlier or wider span, except for ``preserved_kinds``."""
    sorted_spans = sorted(
        spans,
        key=lambda span: (span[0], -span[1], span[2] not in preserved_kinds, span[2]),
    )
    return [
        span
        for index, span in enumerate(sorted_spans)
        if span[2] in preserved_kinds
        or all(span[1] > earlier[1] for earlier in sorted_spans[:index])
    ]


def test_pii_spans_and_scores_match_reference(spark):
    def is_iban(match):
        compact = match[0].replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )

    rules = REFERENCE_PII_RULES | {
        "iban": (
            r"\b[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?\b",
            is_iban,
        ),
        "short_card": (
            REFERENCE_PII_RULES["card"][0],
            lambda match: is_card(match, range(13, 16)),
        ),
        "ssn": (
            r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
            bool,
        ),
        "local_phone": (
            r"(?<![\w+])[(0-9][ ().0-9-]{7,18}[0-9]\b",
            lambda match: 9 <= len(extract_digits(match[0])) <= 11,
        ),
    }

    def iter_scored_spans(text):
        for kind, start, end in reference_spans(text, rules):
            recognizer = next(
                candidate for candidate in RECOGNIZERS if candidate.kind == kind
            )
            context_words = set(
                re.findall(
                    "[a-z]+",
                    f"{text[max(start - 40, 0) : start]} {text[end : end + 20]}".lower(),
                )
            )
            evidence = bool(context_words & set(recognizer.context)) - bool(
                context_words & set(NEGATIVE_CONTEXT_WORDS)
            )
            if (score := round(min(recognizer.score + 0.3 * evidence, 1.0), 2)) >= 0.5:
                yield start, end, kind, score

    fragments = "SSN,call,Amex,order,bank,and then,😀,123-45-6789,000-45-6789,378282246310005,(555) 010-2345".split(
        ","
    )
    fragments += [
        "GB82 WEST 1234 5698 7654 32",
        "GB83WEST12345698765432",
        *PII_FRAGMENTS[-7:],
    ]
    texts = [
        "".join(
            fragment + " ;"[len(fragment) * n % 2]
            for fragment in random.Random(n).choices(fragments, k=20)
        )
        for n in range(200)
    ]
    expected = [
        (n, reference_outermost_spans(iter_scored_spans(text), REFERENCE_PII_RULES))
        for n, text in enumerate(texts)
    ]
    assert {span[2] for _, spans in expected for span in spans} == set(rules)
    assert_rows(
        find_personal_data(documents(spark, enumerate(texts))).select(
            "doc_id", "spans"
        ),
        expected,
    )


def test_secret_spans_and_scores_match_reference(spark, model):
    def mean_log_ratio(value):
        transitions = pairwise(
            ALPHABET.index(char) for char in value if char in ALPHABET
        )
        return fmean(
            [
                model.log_ratios[first * len(ALPHABET) + second]
                for first, second in transitions
            ]
            or [0]
        )

    def iter_scored_spans(text):
        for kind, (pattern, is_valid) in REFERENCE_SECRET_RULES.items():
            for match in filter(is_valid, re.finditer(pattern, text)):
                yield *match.span(), kind, mean_log_ratio(
                    match[2 if kind == "assign" else 0]
                )
        for match in re.finditer("[A-Za-z0-9+/_-]{16,}={0,2}", text):
            if (
                re.search("[A-Za-z]", match[0])
                and len(set(match[0])) >= 6
                and mean_log_ratio(match[0]) >= 0.5
            ):
                yield *match.span(), "random", mean_log_ratio(match[0])

    fragments = [*SECRET_FRAGMENTS, "qZ3x+Vk9", "request_handler", "XXXXXXXX", " ", " "]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(200)
    ]
    expected = [
        (n, *span)
        for n, text in enumerate(texts)
        for span in reference_outermost_spans(
            iter_scored_spans(text), REFERENCE_SECRET_RULES
        )
    ]
    assert {span[3] for span in expected} == {*REFERENCE_SECRET_RULES, "random"}
    assert_rows(
        find_secrets(documents(spark, enumerate(texts)), model).select(
            "doc_id", inline("spans")
        ),
        expected,
    )


def test_scan_preserves_edge_case_rows_without_shuffle_or_python_udf(spark, scan):
    pathological_texts = ["1 " * 100_000, "z" * 300_000 + "@", "+1" + "(" * 100_000]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:5], *pathological_texts]),
        (None, "no id"),
        (None, "no id"),
    ]
    source_df = with_conflicting_columns(documents(spark, rows)).checkpoint()
    result_df = scan[0](source_df)
    assert Counter(result_df.select("doc_id", "redacted").collect()) == Counter(rows)
    assert result_df.agg(F.count("spans")).first()[0] == len(rows)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
    assert scan[0](source_df.limit(0)).collect() == []


def test_checksums_and_context_resolve_ambiguous_matches(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": "pay to [iban] today",
        "pay to GB83 WEST 1234 5698 7654 32 today": None,
        "IBAN BE68 5390 0754 7034 BIC ABCDBEBB": "IBAN [iban] BIC ABCDBEBB",
        "ES9121000418450200051332 1500 EUR": "[iban] 1500 EUR",
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034": "[iban] [iban]",
        "😀 SSN: 123-45-6789.": "😀 SSN: [ssn].",
        "part 123-45-6789": None,
        "SSN: 000-45-6789": None,
        "Amex 378282246310005": "Amex [short_card]",
        "Amex 378282246310006": None,
        "order 378282246310005 by card": None,
        "call (555) 010-2345 now": "call [local_phone] now",
        "call +1 (555) 010-2345 now": "call [phone] now",
        "version 10.0.0.1": "version [ip]",
        "me@10.0.0.1.example é": "[email] é",
    }
    rows_by_text = dict(
        zip(
            cases,
            find_personal_data(documents(spark, enumerate(cases)))
            .orderBy("doc_id")
            .collect(),
        )
    )
    assert [rows_by_text[text].redacted for text in cases] == [
        expected or text for text, expected in cases.items()
    ]
    assert [
        rows_by_text[text].spans[0].score
        for text in ("call +1 (555) 010-2345 now", "version 10.0.0.1")
    ] == [1.0, 0.55]


def test_context_window_extends_past_adjacent_numbers(spark):
    # All numbers are synthetic.
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [ssn], [ssn]",
        "123-45-6789, 234-56-7890 (SSN)": "[ssn], [ssn] (SSN)",
        "Amex exp 12/27: 378282246310005": "Amex exp 12/27: [short_card]",
        "order 12, card 378282246310005": None,
    }
    for prefix in ("😀\n" * count for count in range(25)):
        cases[f"{prefix}ssn{' ' * 37}123-45-6789"] = f"{prefix}ssn{' ' * 37}[ssn]"
        cases[f"{prefix}123-45-6789{' ' * 17}ssn"] = f"{prefix}[ssn]{' ' * 17}ssn"
        cases[f"{prefix}ssn{' ' * 38}123-45-6789{' ' * 18}ssn"] = None
    rows = (
        find_personal_data(documents(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in rows] == [
        expected or text for text, expected in cases.items()
    ]


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(7)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=28))
        for _ in range(100)
    ]
    identifiers = """getElementsByClassName MAXIMUM_RETRY_ATTEMPTS internationalization src/main/resources/templates
        calculate_total_price_2024 content-security-policy NullPointerException 4111111111111111""".split()
    spans_by_id = collect_spans_by_id(
        find_secrets(
            documents(
                spark, enumerate(f"see {value}." for value in keys + identifiers)
            ),
            model,
        )
    )
    assert sum(
        spans_by_id[n] == [("random", 4, 4 + len(key))] for n, key in enumerate(keys)
    ) >= 0.95 * len(keys)
    assert [
        identifier
        for n, identifier in enumerate(identifiers, len(keys))
        if spans_by_id[n]
    ] == []


def test_log_ratios_match_smoothed_markov_chains(spark):
    samples = [("ab", True), ("aa", False), ("a?a", False), (None, True), ("ab", None)]
    samples_df = spark.createDataFrame(samples, "sample string, is_random boolean")
    log_ratios = RandomnessModel.fit(samples_df).log_ratios
    assert list(map(math.exp, log_ratios[:2])) == pytest.approx(
        [0.5 / 33 * 34 / 2.5, 1.5 / 33 * 34 / 0.5], 1e-3
    )
    assert not any(RandomnessModel.fit(samples_df.filter("is_random")).log_ratios)


@pytest.mark.parametrize(
    ("report", "kinds", "order"),
    [
        (queries.personal_data_report, REFERENCE_PII_RULES, lambda span: 0),
        (queries.secret_report, REFERENCE_SECRET_RULES, lambda span: span[1]),
    ],
    ids=["personal", "secret"],
)
def test_reports_match_reference_patterns_on_sample_corpus(
    spark, medium_dir, report, kinds, order
):
    rows_by_id = {row.doc_id: row for row in report(spark, medium_dir).collect()}
    for document in read_corpus_table(spark, medium_dir, "documents").collect():
        spans = sorted(reference_spans(document.text, kinds), key=order)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert rows_by_id[document.doc_id] == (
            document.doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
