"""Licence detection ignores formatting but requires every word to match. All copyright holders are fictional."""

from __future__ import annotations

import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, lit

from stallwatch.llm import queries
from stallwatch.llm.known_licences import (
    PUBLISHED_DIGESTS,
    PUBLISHED_PATTERNS,
    ALL_RIGHTS_RESERVED,
    iter_licence_texts,
)
from stallwatch.llm.licences import (
    build_catalogue,
    read_catalogue,
    scan_licences,
    build_standard_catalogue,
)
from stallwatch.workspace import staged
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_words
from tests.support import collect_by_key, require_dataset_dir

LICENCE_TEXTS = dict(reversed(list(iter_licence_texts())))
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
NO_MATCH = (None, None, [], False)


@pytest.fixture(scope="module")
def catalogue(spark):
    return staged(build_standard_catalogue(spark))


def run_licence_scan(spark, catalogue, texts):
    results = collect_by_key(
        scan_licences(make_documents(spark, texts), catalogue),
        "licence",
        "terms",
        "licences",
        "is_licence_text",
    )
    return [results[doc_id] for doc_id in range(len(texts))]


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark, catalogue):
    mit = " ".join(LICENCE_TEXTS["MIT"].split())
    spelling_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
    )
    variants = [
        f"MIT License\r\n\r\nCopyright (c) 2031 Ada Example\r\n\r\n{mit}\r\n",
        textwrap.indent(
            f"© Example Ltd.\nAll rights reserved.\n{textwrap.fill(spelling_variant, 37)}",
            " * ",
        ),
        mit.upper().replace('"', "“"),
    ]
    for licence, terms, _, is_licence_text in run_licence_scan(
        spark, catalogue, variants
    ):
        assert (licence, terms, is_licence_text) == ("MIT", "permissive", True)


def test_distinguishes_texts_differing_by_one_word_or_clause(spark, catalogue):
    bulleted = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "-")
    )
    texts = [
        bulleted,
        LICENCE_TEXTS["BSD-2-Clause"],
        LICENCE_TEXTS["MIT"].replace("is hereby", "is not"),
    ]
    texts.append("This work is not licensed under the MIT License.")
    assert [row[0] for row in run_licence_scan(spark, catalogue, texts)] == [
        "BSD-3-Clause",
        "BSD-2-Clause",
        None,
        None,
    ]


def test_detects_embedded_notices_and_reports_most_restrictive(spark, catalogue):
    filler = " ".join(generate_words(0, 100_000))
    texts = [
        f"{filler}\nReleased under the MIT licence\n{filler}\nLicensed under CC BY-NC 4.0.",
        "code\n\n# This work is licensed under the GNU\n# General Public License v3\n\ncode",
        "// SPDX-License-Identifier: Apache-2.0\nAll rights reserved.",
        "A story.\nCopyright 2031 Ada Example. All Rights Reserved.",
    ]
    assert [row[:3] for row in run_licence_scan(spark, catalogue, texts)] == [
        ("CC-BY-NC-4.0", "noncommercial", ["CC-BY-NC-4.0", "MIT"]),
        ("GPL-3.0", "copyleft", ["GPL-3.0"]),
        ("Apache-2.0", "permissive", ["Apache-2.0", ALL_RIGHTS_RESERVED]),
        (ALL_RIGHTS_RESERVED, "reserved", [ALL_RIGHTS_RESERVED]),
    ]


def test_detects_multi_paragraph_licences_in_longer_texts(spark, catalogue):
    mit, bsd = (
        LICENCE_TEXTS[licence].replace(".\n", ".\n\n")
        for licence in ("MIT", "BSD-3-Clause")
    )
    filler = " ".join(generate_words(0, 100_000))
    texts = [
        f"#!/bin/sh\n{textwrap.indent(mit, '# ')}\nexit 0",
        f"{filler}\n{bsd}\n\n{filler}\n\nCopyright (c) 2031 Ada Example\n\n{mit}\n\n{filler}",
        f"{mit[:300]}\n\n{mit}",
        f"code\n\n{mit.replace('free of', 'rich in')}\n\ncode",
        f"code\n\n{mit[:-40]}\n\n{filler}",
    ]
    assert [row[2:] for row in run_licence_scan(spark, catalogue, texts)] == [
        (["MIT"], False),
        (["BSD-3-Clause", "MIT"], False),
        (["MIT"], False),
        ([], False),
        ([], False),
    ]


def test_detects_passages_with_shuffle_joins_and_null_id(without_broadcasts):
    spark = without_broadcasts
    mit = LICENCE_TEXTS["MIT"].replace(".\n", ".\n\n")
    catalogue = build_catalogue(
        make_documents(spark, [mit]).withColumn("licence", lit("MIT"))
    )
    docs = make_documents(spark, [f"code\n{mit}", mit, "code"], ids=[None, 1, 2])
    results = collect_by_key(
        scan_licences(docs, catalogue), "licence", "is_licence_text"
    )
    assert results == {None: ("MIT", False), 1: ("MIT", True), 2: (None, False)}


def test_preserves_edge_case_and_duplicate_rows(spark, catalogue):
    assert (
        run_licence_scan(
            spark, catalogue, [*EDGE_CASE_TEXTS, "Copyright 2031 Ada Example"]
        )
        == [NO_MATCH] * 7
    )
    docs = make_documents(spark, ["License: MIT"] * 3, ids=[1, 1, None])
    assert Counter(row[:2] for row in scan_licences(docs, catalogue).collect()) == {
        (1, "MIT"): 2,
        (None, "MIT"): 1,
    }
    assert scan_licences(make_documents(spark, []), catalogue).collect() == []


def test_each_digest_maps_to_one_licence(catalogue):
    assert (
        catalogue.groupBy("digest")
        .agg(count_distinct("licence").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def test_reads_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it\nonly at home.")
    (tmp_path / "Blank.txt").write_text("---")
    results = run_licence_scan(
        spark, read_catalogue(spark, str(tmp_path)), ["USE IT ONLY AT HOME", ""]
    )
    assert results == [("House-1.0", "other", ["House-1.0"], True), NO_MATCH]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="This system has no copies of the common licences.",
)
def test_published_digests_match_system_licence_texts(spark):
    outlines = {
        bytes(row.digest).hex(): row.outline
        for row in read_catalogue(spark, str(SYSTEM_LICENCES_DIR)).collect()
    }
    assert {
        licence: outlines[digest] for licence, digest in PUBLISHED_DIGESTS.items()
    } == PUBLISHED_PATTERNS


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="This system has no copies of the common licences.",
)
def test_detects_all_published_licences_in_concatenated_text(spark, catalogue):
    bundle = "\nThe next part comes under these terms:\n".join(
        path.read_text() for path in SYSTEM_LICENCES_DIR.iterdir()
    )
    ((_, _, licences, is_licence_text),) = run_licence_scan(spark, catalogue, [bundle])
    assert set(PUBLISHED_DIGESTS) <= set(licences) and not is_licence_text


def test_detects_every_licence_notice_in_dataset(spark):
    licence_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    texts = collect_by_key(
        queries.read_corpus_table(spark, require_dataset_dir("sf0.01"), "documents"),
        "text",
    )
    expected = {
        doc_id: sorted(
            {
                licence_by_notice[line]
                for line in text.split("\n")
                if line in licence_by_notice
            }
        )
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(
            queries.licence_scan(spark, require_dataset_dir("sf0.01")), "licences"
        )
        == expected
    )
    assert any(expected.values())
