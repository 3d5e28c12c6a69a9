import hashlib
import random
import re
import textwrap

from tallygrove.llm import queries
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.license_catalogue import (
    HOLDER,
    LICENSE_TEXTS,
    load_full_license_texts,
)
from tallygrove.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    LITERAL,
    default_catalogue,
    scan_licenses,
)
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns

GENERIC_HOLDER_TEXTS = {
    name: text.replace(HOLDER, "THE COPYRIGHT HOLDER OR ITS")
    for name, text in LICENSE_TEXTS.items()
}


def reference_scan(text, catalogue):
    """Return ``(licenses, fragments, is_license, rights_reserved)`` using one regex per passage."""

    def normalize(part):
        return "".join(f" {word}" for word in re.findall(r"[^\W_]+", part.lower()))

    def build_pattern(passage):
        return (
            r"(?: \S+){1,8}".join(parts)
            if any(parts := list(map(normalize, passage.split(HOLDER))))
            else "(?!)"
        )

    lines = map(normalize, (text or "").split("\n"))
    body = "".join(
        line for line in lines if not re.match(r" copyright( c)? [0-9]{4}( |$)", line)
    )
    full_matches = [
        (name, template)
        for name, template in catalogue
        if re.search(build_pattern(template) + "( |$)", body)
    ]
    covered_patterns = {
        build_pattern(paragraph)
        for _, template in full_matches
        for paragraph in template.split("\n\n")
    }
    partial_matches = {
        name
        for name, template in catalogue
        for pattern in set(map(build_pattern, template.split("\n\n")))
        - covered_patterns
        if re.search(pattern + "( |$)", body)
    }
    licenses = {name for name, _ in full_matches}
    is_license = any(
        re.fullmatch(
            build_pattern(template), re.sub(r"^ all rights reserved\b", "", body)
        )
        for _, template in full_matches
    )
    return (
        sorted(licenses),
        sorted(partial_matches - licenses),
        is_license,
        " all rights reserved " in f"{body} " and not full_matches,
    )


def reference_digest(text):
    """Compute the expected digest by applying the default normalization line by line."""
    cleaned_lines = []
    for line in (text or "").lower().split("\n"):
        if re.match(
            r"([^\w(©]|_)*(copyright[ \t]*(\(c\)|©|[\[<{]|[0-9]{4})|©|\(c\)[ \t]*[0-9]{4})",
            line,
        ):
            line = "".join(line.partition("all rights reserved")[1:])
        cleaned_lines.append(re.sub(r"^[\W_]*[0-9]{1,2}[.)](?=[ \t])", "", line))
    normalized = re.sub(r"\bversion(?=\s*[0-9])", "v", "\n".join(cleaned_lines))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    alphanumeric = "".join(filter(str.isalnum, normalized))
    return hashlib.sha256(alphanumeric.encode()).hexdigest() if alphanumeric else None


def test_matches_named_holders_and_reports_modified_licenses_as_fragments(spark):
    # The copyright holders and the usage restriction are fictional.
    named_holder_text = LICENSE_TEXTS["BSD-3-Clause"].replace(
        HOLDER, "the Nobody Project, Inc."
    )
    first_paragraph, rest = GENERIC_HOLDER_TEXTS["MIT"].split("\n\n", 1)
    cases = {
        f"Copyright (c) 2031, Nobody\nAll rights reserved.\n{named_holder_text}": (
            ["BSD-3-Clause"],
            [],
            True,
            False,
        ),
        f"# Copyright 2031 Nobody. All rights reserved.\n{named_holder_text}\nimport os": (
            ["BSD-3-Clause"],
            [],
            False,
            False,
        ),
        f"{first_paragraph}\n\nIt may not be used commercially or to train models.\n\n{rest}": (
            [],
            ["MIT"],
            False,
            False,
        ),
        "© Nobody & Co. All rights reserved.\n1. Version 2 of the programme": (
            [],
            [],
            False,
            True,
        ),
    }
    result_df = scan_licenses(
        documents(spark, enumerate(cases)), default_catalogue(spark)
    )
    assert_rows(
        result_df,
        [
            (n, *expected, reference_digest(text))
            for n, (text, expected) in enumerate(cases.items())
        ],
    )


def test_multi_pass_scan_matches_reference_on_random_texts(spark):
    templates = [
        "a b\n\nc <holder> d",
        "A, b!\n\nd d d",
        "<holder> b c a",
        "c c <holder>",
        "d <holder><holder> a a",
    ]
    catalogue = [
        *zip("PQRST", templates),
        ("U", "e"),
        ("P", "b b b\n\n<holder>\n\n..."),
        ("V", ""),
    ]
    tokens = [
        *"a b c d a b c d x".split(),
        "\n",
        "\nCopyright (c) 2031",
        "e",
        "All rights reserved.",
    ]
    texts = [
        " ".join(random.Random(seed).choices(tokens, k=seed % 25))
        for seed in range(500)
    ]
    catalogue_df = spark.createDataFrame(catalogue, "license string, text string")
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), catalogue_df, LITERAL, segments_per_pass=9
    ).drop("digest")
    assert_rows(
        result_df,
        [(n, *reference_scan(text, catalogue)) for n, text in enumerate(texts)],
    )


def test_sample_file_licenses_match_reference(spark, medium_dir):
    catalogue = read_corpus_table(spark, medium_dir, "license_catalog").collect()
    catalogue += [(name, name) for name in queries.NAMED_LICENSES]
    expected = [
        (name, row.doc_id, *reference_scan(row.text, catalogue))
        for name in ("documents", "package_files")
        for row in read_corpus_table(spark, medium_dir, name).collect()
    ]
    assert_rows(queries.document_licenses(spark, medium_dir), expected)


def test_matching_depends_on_wording_not_formatting(spark, either_size):
    commented = textwrap.indent(
        textwrap.fill(" ".join(GENERIC_HOLDER_TEXTS["MIT"].split()), 37), " * "
    ).replace("\n", "\r\n")
    respelled = (
        commented.replace("sublicense", "sub-licence").replace(" and ", " & ").upper()
    )
    cases = {
        f"MIT Licence\n\n * Copyright (c) 2031 Nobody & Sons\r\n{respelled}": (
            ["MIT"],
            True,
        ),
        f"Some prose.\n\n© Nobody\n{GENERIC_HOLDER_TEXTS['ISC']}\n\nMore prose.": (
            ["ISC"],
            False,
        ),
        GENERIC_HOLDER_TEXTS["MIT"].replace("free of charge", "for a fee"): ([], False),
        "x\nLICENCED under the Apache License v2.0\nCopyright 2031 Nobody. All rights reserved.": (
            ["Apache-2.0"],
            False,
        ),
        "Not released under the MIT License.": ([], False),
        "// SPDX-License-Identifier: GPL-2.0": (["GPL-2.0"], True),
    }
    actual = (
        scan_licenses(documents(spark, enumerate(cases)), default_catalogue(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.is_license) for row in actual] == list(cases.values())


def test_distinguishes_related_licenses_regardless_of_bullet_style(spark):
    bsd2 = GENERIC_HOLDER_TEXTS["BSD-2-Clause"]
    bsd3 = GENERIC_HOLDER_TEXTS["BSD-3-Clause"]
    cases = {
        f"BSD 3-Clause License\n\nCopyright (c) 2031, Nobody\n{bsd3}": (
            ["BSD-3-Clause"],
            True,
        ),
        re.sub(r"\d\. ", "* ", bsd3).replace("HOLDER OR", "OWNER OR"): (
            ["BSD-3-Clause"],
            True,
        ),
        re.sub(r"(\d)\. ", r"(\1) ", bsd2): (["BSD-2-Clause"], True),
        bsd2.replace("2. ", "2. Nobody may sell it.\n\n3. "): ([], False),
    }
    header_licenses = ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0")
    cases |= {
        f"{textwrap.indent(GENERIC_HOLDER_TEXTS[name], '#')}\nimport os": (
            [name],
            False,
        )
        for name in header_licenses
    }
    actual = (
        scan_licenses(documents(spark, enumerate(cases)), default_catalogue(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.is_license) for row in actual] == list(cases.values())


def test_detects_standalone_and_embedded_full_licenses(spark):
    texts = load_full_license_texts() | {
        name: GENERIC_HOLDER_TEXTS[name] for name in ("BSD-2-Clause", "BSD-3-Clause")
    }
    assert set(texts) >= {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
        "Unlicense",
    }
    cases = {text: ([name], True) for name, text in texts.items()}
    cases |= {
        f"Café 𝒜 prose.\n\n{text}\nMore prose.": ([name], False)
        for name, text in texts.items()
    }
    cases[texts["Apache-2.0"].partition("APPENDIX:")[0]] = (["Apache-2.0"], True)
    cases[texts["BSD-2-Clause"] + texts["BSD-3-Clause"]] = (
        ["BSD-2-Clause", "BSD-3-Clause"],
        False,
    )
    # This modified license is synthetic test data.
    cases["Prose.\n" + texts["BSD-3-Clause"].replace("must retain", "must remove")] = (
        [],
        False,
    )
    actual = (
        scan_licenses(documents(spark, enumerate(cases)), default_catalogue(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.is_license) for row in actual] == list(cases.values())


def test_handles_edge_case_rows_with_custom_catalogue(spark):
    custom_licenses = [
        ("Own", "Use it, freely!"),
        ("Own", "use it freely"),
        ("Blank", "..."),
        (None, "one"),
        ("Null", None),
    ]
    catalogue_df = spark.createDataFrame(custom_licenses, "license string, text string")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "use\nit FREELY"),
        (9, "a\nuse it freely"),
        (9, "a\nuse it freely"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results_by_id = {
        row.doc_id: row[1:] for row in scan_licenses(docs_df, catalogue_df).collect()
    }
    assert (
        results_by_id[0]
        == results_by_id[1]
        == results_by_id[2]
        == ([], [], False, False, None)
    )
    assert results_by_id[None] == (
        ["Own"],
        [],
        True,
        False,
        hashlib.sha256(b"useitfreely").hexdigest(),
    )
    assert [results_by_id[doc_id][0] for doc_id in (3, 4, 5, 9)] == [
        [],
        [],
        [],
        ["Own"],
    ]
    assert scan_licenses(docs_df.limit(0), catalogue_df).collect() == []
    assert scan_licenses(docs_df, catalogue_df.limit(0)).count() == len(results_by_id)


def test_detects_all_license_notices_in_sample_corpus(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    expected = []
    for doc_id, text, *_ in read_corpus_table(spark, medium_dir, "documents").collect():
        licenses = ",".join(
            name for notice, name in notices.items() if notice in text.split("\n")
        )
        expected.append(
            (
                doc_id,
                licenses or None,
                "All rights reserved." in text and not licenses,
                reference_digest(text),
            )
        )
    result_df = queries.stated_licenses(spark, medium_dir)
    assert_rows(
        result_df.select("doc_id", "licenses", "rights_reserved", "digest"), expected
    )
