import math
from datetime import date
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit, size, transform

from tallygrove.functions import csv_text, dates, normal, numbers, text
from tallygrove.functions.literals import array_literal, lookup_by_index


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each input value and returns ``{input: result}``."""

    def apply(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(
            zip(
                values, (row[0] for row in df.select(column_fn(col("value"))).collect())
            )
        )

    return apply


def test_parse_short_date_applies_century_pivot_and_rejects_invalid_input(evaluate):
    cases = {
        "1/2/68": date(2068, 1, 2),
        "1/2/69": date(1969, 1, 2),
        "02/29/00": date(2000, 2, 29),
    }
    cases |= dict.fromkeys(
        [
            "02/30/18",
            "01/02/2018",
            "1/2/8",
            "1/2/18 ",
            "1/2/18\n",
            "0/1/18",
            "junk",
            "",
            None,
        ]
    )
    assert evaluate(dates.parse_short_date, cases) == cases


def test_seconds_between_is_signed_and_does_not_overflow(evaluate):
    cases = {date(1969, 1, 2): -259_200, date(2068, 1, 5): 36_159 * 86_400, None: None}
    assert (
        evaluate(
            lambda end: dates.seconds_between(lit(date(1969, 1, 5)), end), cases, "date"
        )
        == cases
    )


def test_weeks_start_on_monday(evaluate):
    cases = {
        date(2018, 1, 1): date(2018, 1, 1),
        date(2018, 1, 7): date(2018, 1, 1),
        date(1969, 1, 2): date(1968, 12, 30),
    }
    assert evaluate(dates.week_start, cases, "date") == cases


def test_numbers_are_parsed_strictly(evaluate):
    cases = {"00793": 793.0, " 9.0e3\n": 9000.0, "-.5": -0.5, "5.": 5.0}
    cases |= dict.fromkeys(
        ["481XX", "12d", "NaN", "Infinity", "1e999", "1 2", ".", "", None]
    )
    assert evaluate(numbers.parse_number, cases) == cases


def test_integers_must_fit_64_bits(evaluate):
    cases = {"-007": -7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "1.0", "1e3", " 1"]
    )
    assert evaluate(numbers.parse_integer, cases) == cases


def test_money_labels_round_half_to_even(evaluate):
    cases = {
        0.5: "$0",
        1.5: "$2",
        2.5: "$2",
        -0.4: "$0",
        2670.5: "$2,670",
        -1234.6: "$-1,235",
        math.inf: None,
    }
    assert evaluate(numbers.dollar_label, cases, "double") == cases
    assert evaluate(numbers.money_label, [2670.5], "double") == {2670.5: "$ 2670"}


def test_rounding_ignores_floating_point_noise(evaluate):
    cases = {
        0.0625: 0.062,
        0.06250000000001: 0.062,
        0.06349999999999: 0.064,
        0.06251: 0.063,
    }
    assert (
        evaluate(lambda value: numbers.round_even(value, 3), cases, "double") == cases
    )


def test_tokens_keep_inner_apostrophes_dots_and_commas(evaluate):
    cases = {
        "I can't pay {$1,200.00} on XX/XX via e-mail": "i can't pay 1,200.00 on xx xx via e mail".split(),
        "'It’s' a.b.c. a..b 1.a a,b a_b": "it’s a.b.c a b 1 a a b a_b".split(),
        "𝒜'b 😡'b e\u0301's": ["𝒜'b", "b", "e\u0301", "s"],
        "?!": [],
        None: None,
    }
    assert evaluate(text.tokens, cases) == cases


def test_very_long_tokens_do_not_overflow_regex_stack(evaluate):
    texts = ["a" * 300_000, "a." * 150_000 + "a"]
    assert list(
        evaluate(lambda value: size(text.stems(value, [])), texts).values()
    ) == [1, 1]


def test_remove_words_matches_whole_words_longest_first(evaluate):
    cases = {
        "a an and, ant": " , ant",
        "it’s it’ll": " ’ll",
        "éa a1 𝒜a a_a": "éa a1 𝒜a _",
        "c++ x": " x",
    }
    words = ["a", "an", "an and", "it", "it’s", "c++", ""]
    assert evaluate(lambda value: text.remove_words(value, words), cases) == cases


def test_transform_order_affects_result(evaluate):
    lower, strip, remove = text.build_cleaning_transforms(["don't", "the"])
    raw = "Don't  THE bank!"
    assert evaluate(
        lambda value: text.apply_transforms(value, [lower, strip, remove]), [raw]
    ) == {raw: "dont   bank"}
    assert evaluate(
        lambda value: text.apply_transforms(value, [lower, remove, strip]), [raw]
    ) == {raw: "   bank"}


def test_normal_cdf_matches_standard_library(evaluate):
    cases = {
        z: NormalDist().cdf(z)
        for z in [step / 8 for step in range(-80, 81)] + [-1e300, 1e300]
    } | {None: None}
    assert evaluate(
        lambda _: normal.normal_cdf("value"), cases, "double"
    ) == pytest.approx(cases, abs=1e-14)


def test_normal_quantile_matches_standard_library(evaluate):
    probs = [step / 200 for step in range(1, 200)] + [1e-5, 1e-12, 1e-100, 1 - 1e-13]
    invalid_probs = [0.0, 1.0, 2.0, None]
    actual = evaluate(
        lambda _: normal.normal_quantile("value"), probs + invalid_probs, "double"
    )
    assert [actual[p] for p in probs] == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probs], rel=1e-13
    )
    assert {actual[p] for p in invalid_probs} == {None}


def test_csv_records_keep_quoted_newlines_and_tolerate_unmatched_quote(evaluate):
    cases = {
        '\ufeffa,b\r\n\r\n"x\r\n\ny",""\n\n,\n': ["a,b", '"x\r\n\ny",""', ","],
        'a,b\n5" disk,1\nc\rd,2': ["a,b", '5" disk,1', "c\rd,2"],
        "": [],
    }
    assert evaluate(csv_text.records, cases) == cases


def test_csv_fields_are_only_unquoted_and_trimmed(evaluate):
    cases = {
        ' a\t,, " b,""c""\n " ,"",\\': ["a", "", 'b,"c"\n', "", "\\"],
        ",": ["", ""],
    }
    assert evaluate(csv_text.fields, cases) == cases


def test_column_names_are_sanitized_and_deduplicated(evaluate):
    cases = {
        "ZIP code,ZIP code,1st": ["ZIP_code", "ZIP_code_1", "X1st"],
        "a,a,a_1,A,a": ["a", "a_2", "a_1", "A", "a_3"],
        ",,_n,Région,😡": ["X", "X_1", "X_n", "Région", "X_"],
    }
    actual = evaluate(
        lambda line: csv_text.make_names_unique(
            transform(csv_text.fields(line), csv_text.valid_name)
        ),
        cases,
    )
    assert actual == cases


def test_array_literals_support_special_characters_and_empty_arrays(spark):
    values = ['"', "\\", "𝒜", "", "${x}", "\x00"]
    row = (
        spark.range(1)
        .select(
            array_literal(values),
            array_literal([], "int"),
            lookup_by_index(values, lit(-1)),
            lookup_by_index(values, lit(2)),
        )
        .first()
    )
    assert tuple(row) == (values, [], None, "𝒜")
