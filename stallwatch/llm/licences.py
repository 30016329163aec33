"""Licence detection by hashing canonicalised text.

Copies of a licence differ in case, layout, punctuation, list numbers, copyright lines and spelling, as described in
the SPDX matching guidelines. These differences are normalised away, and the SHA-256 digest of the result is looked up
in a catalogue. Matching is exact: a text with one changed word is a different licence and does not match.

A long licence can also be embedded in a larger document, such as in a file header or a bundle of notices. Candidate
passages are extracted for hashing with a regex (`outline`) made of the licence's prefix, a fixed gap and its suffix.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from stallwatch.llm.balancing import prepare_lookup_table
from stallwatch.llm.known_licences import (
    PUBLISHED_DIGESTS,
    PUBLISHED_PATTERNS,
    ALL_RIGHTS_RESERVED,
    iter_licence_texts,
)
from stallwatch.workspace import staged

# Licence categories, from most to least restrictive, each with a regex for its licence identifiers.
LICENCE_TERM_PATTERNS = {
    "reserved": f"^{ALL_RIGHTS_RESERVED}$",
    "noncommercial": "-NC-",
    "no-derivatives": "-ND-",
    "copyleft": "^(?:[AL]?GPL|GFDL|MPL|EPL|EUPL|CDDL)-|-SA-",
    "permissive": "^(?:MIT|ISC|0BSD|BSD-|Apache-|CC0-|CC-BY-|Unlicense|Zlib|BSL-)",
}

# Spelling variants and their canonical forms, applied after spaces are removed. Both sides of the lookup use the same
# rules, so it is harmless if a rule also matches an unrelated word.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "iz": "is",
    "our": "or",
    "ll": "l",
    "dgement": "dgment",
    "programme": "program",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
    "https": "http",
    "version": "v",
}

_COMMENT_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)](?=\h)"
_CANONICAL_RIGHTS_RESERVED = "alrightsreserved"

# Lengths in canonical characters. Shorter notices must match a whole segment, as surrounding text could negate them.
_MIN_PASSAGE_LENGTH = 200
_AFFIX_LENGTH = 12


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbers, and keep only letters, digits and line breaks.

    The word "a" is also removed, because "a GPL" would otherwise match "AGPL" once spaces are stripped.
    """
    stripped = regexp_replace(
        lower(text),
        f"(?m){_COMMENT_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    return regexp_replace(
        replace(stripped, lit("&"), lit("and")),
        r"[^a-z\p{L}\p{N}\n]+|a(?<!\wa)(?!\w)",
        "",
    )


def _canonicalise(normalised: Column) -> Column:
    """Return the canonical form of normalised text whose line breaks have been removed."""
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(replacement))
    # Strip "All rights reserved" as part of the copyright line, unless it is the entire text.
    return regexp_replace(
        normalised,
        f"{_CANONICAL_RIGHTS_RESERVED}(?:(?=.)|(?<=.{_CANONICAL_RIGHTS_RESERVED}))",
        "",
    )


def _digest(canonical: Column) -> Column:
    return unhex(sha2(canonical, 256)).alias("digest")


def _text_prefix(text: Column) -> Column:
    return substring(text, 1, _AFFIX_LENGTH).alias("opening")


def _passage_pattern(canonical: Column) -> Column:
    gap = format_string(".{%d}", length(canonical) - 2 * _AFFIX_LENGTH)
    pattern = concat(
        _text_prefix(canonical),
        gap,
        substring(canonical, -_AFFIX_LENGTH, _AFFIX_LENGTH),
    )
    return when(length(canonical) >= _MIN_PASSAGE_LENGTH, pattern).alias("outline")


def _remove_line_breaks(normalised: Column) -> Column:
    return replace(normalised, lit("\n"), lit(""))


def canonical_text(text: Column) -> Column:
    """Return the canonical form of a whole text, containing only letters and digits."""
    return _canonicalise(_remove_line_breaks(_normalise_text(text))).alias("canonical")


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a catalogue (`licence`, `digest`, `outline`) from (`licence`, `text`) rows, skipping empty canonical texts."""
    canonical = col("canonical")
    labelled = texts.select("licence", canonical_text(col("text"))).filter(
        col("licence").isNotNull()
    )
    return labelled.filter(canonical != "").select(
        "licence", _digest(canonical), _passage_pattern(canonical)
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Build a catalogue from a directory of text files named after their licence, such as `Apache-2.0.txt`."""
    licence = regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias("licence")
    return build_catalogue(
        spark.read.text(path, wholetext=True).select(
            licence, col("value").alias("text")
        )
    )


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Build the catalogue of common software and Creative Commons licences, their headers and one-sentence notices."""
    texts = spark.createDataFrame(
        pa.table(list(zip(*iter_licence_texts())), names=["licence", "text"])
    )
    entries = [
        {
            "licence": licence,
            "digest": bytes.fromhex(digest),
            "outline": PUBLISHED_PATTERNS[licence],
        }
        for licence, digest in PUBLISHED_DIGESTS.items()
    ]
    return build_catalogue(texts).union(
        spark.createDataFrame(pa.Table.from_pylist(entries))
    )


def _restrictiveness_key(licence: Column) -> Column:
    """Return a struct that sorts the most restrictive `licence` first. Unknown `terms` rank as most restrictive."""

    def build_sort_key(rank: int, terms: str) -> Column:
        return struct(
            lit(rank).alias("rank"), licence.alias("licence"), lit(terms).alias("terms")
        )

    # Many open licences also say "All rights reserved", so rank it last to select it only when nothing else matches.
    ranks = {terms: rank for rank, terms in enumerate(LICENCE_TERM_PATTERNS)} | {
        "reserved": len(LICENCE_TERM_PATTERNS)
    }
    cases = (
        when(licence.rlike(pattern), build_sort_key(ranks[terms], terms))
        for terms, pattern in LICENCE_TERM_PATTERNS.items()
    )
    return coalesce(*cases, build_sort_key(0, "other"))


def _hash_segments(texts: DataFrame) -> DataFrame:
    """Compute the `digest` and prefix (`opening`) of each `doc`'s full text (`place` 0), paragraphs and lines."""
    normalised = col("squeezed")
    canonical = col("canonical")
    paragraphs = split(
        _remove_line_breaks(replace(normalised, lit("\n\n"), lit(" "))), " "
    )
    segments = array_distinct(
        concat(
            array(_remove_line_breaks(normalised)), paragraphs, split(normalised, "\n")
        )
    )
    return (
        texts.select("doc", _normalise_text(col("text")).alias("squeezed"))
        .select("doc", posexplode(segments).alias("place", "unit"))
        .select("doc", "place", _canonicalise(col("unit")).alias("canonical"))
        .select("doc", "place", _digest(canonical), _text_prefix(canonical))
    )


def _hash_matching_passages(
    texts: DataFrame, candidates: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Compute the `digest` of each passage matching a pattern, for the (`doc`, `opening`) pairs in `candidates`."""
    return (
        texts.join(prepare_lookup_table(candidates.distinct()), "doc")
        .select("doc", "opening", canonical_text(col("text")))
        .join(patterns, "opening")
        .select(
            "doc",
            explode(regexp_extract_all("canonical", col("outline"), 0)).alias(
                "passage"
            ),
        )
        .select("doc", _digest(col("passage")))
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match the full text, paragraphs and lines of each document (`doc_id`, `text`) against `catalogue`.

    Returns `doc_id`, the most restrictive `licence` found and its `terms` (see `LICENCE_TERM_PATTERNS`), a sorted
    array of all `licences`, and `is_licence_text`, which is true if the whole document matches. Lookups join on
    digests, and only matches are shuffled. Documents with a line that starts with the prefix of a long licence are
    rescanned for passages spanning any number of paragraphs.

    Null, empty or unmatched text yields null, null, an empty array and false. Ties in restrictiveness are broken by
    licence name. Rows that share an id each get the combined matches for that id, and null is treated as a regular
    id. Long texts are not truncated, and extra columns are ignored regardless of name. Empty input produces an empty
    result.
    """
    texts = docs.select(struct("doc_id").alias("doc"), "text")
    catalogue = staged(catalogue)
    digest_lookup = prepare_lookup_table(
        catalogue.select("licence", "digest").distinct()
    )
    patterns = (
        catalogue.select("outline", _text_prefix(col("outline"))).dropna().distinct()
    )
    prefix_lookup = prepare_lookup_table(
        patterns.select("opening", lit(True).alias("is_lead")).distinct()
    )
    segments = (
        _hash_segments(texts)
        .join(digest_lookup, "digest", "left")
        .join(prefix_lookup, "opening", "left")
    )
    matches = staged(segments.filter(col("licence").isNotNull() | col("is_lead")))
    passages = _hash_matching_passages(
        texts,
        matches.filter("is_lead").select("doc", "opening"),
        prepare_lookup_table(patterns),
    )
    doc_licences = (
        matches.filter(col("licence").isNotNull())
        .unionByName(passages.join(digest_lookup, "digest"), allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            F.min("place").alias("place"),
        )
        .withColumn("strictest", array_min(transform("licences", _restrictiveness_key)))
    )
    return (
        texts.select("doc")
        .join(doc_licences, "doc", "left")
        .select(
            *("doc.doc_id", "strictest.licence", "strictest.terms"),
            coalesce("licences", array().cast("array<string>")).alias("licences"),
            col("place").eqNullSafe(0).alias("is_licence_text"),
        )
    )
