"""Test counts against reference SQL, token metrics against the tokenizer, and filter decisions against labels."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stallwatch.llm import queries
from stallwatch.llm.fertility import FertilityMeter
from stallwatch.llm.quality import evaluate_quality, filter_by_quality
from stallwatch.llm.queries_sql import QUALITY_COUNTS_SQL
from stallwatch.llm.vocabulary import vocabulary_path
from stallwatch.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    run_duckdb_query,
    words_of,
)
from tests.support import assert_same_rows, collect_by_key, require_dataset_dir

pytestmark = pytest.mark.usefixtures("vocabularies")

# Ordinary prose in three scripts, written for the test.
PROSE_SAMPLES = {
    "Latin": "The harbour was quiet that morning, and the few boats that had stayed out overnight came back with "
    "little to show for it. Nobody could remember a season in which the herring had arrived so late.",
    "Cyrillic": "В то утро в гавани было тихо, и несколько лодок, оставшихся в море на ночь, вернулись почти без "
    "улова. Никто не мог вспомнить года, когда сельдь приходила бы так поздно.",
    "Greek": "Το λιμάνι ήταν ήσυχο εκείνο το πρωί και οι λίγες βάρκες που έμειναν έξω τη νύχτα γύρισαν σχεδόν "
    "άδειες. Κανείς δεν θυμόταν άλλη χρονιά που τα ψάρια άργησαν τόσο πολύ.",
}


@pytest.fixture(scope="module")
def paths():
    return queries.get_quality_vocabulary_paths()


def test_edge_case_counts_match_reference_sql(spark, paths):
    rng = random.Random(3)
    phrase = " ".join(generate_words(0, 9))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{phrase} x {phrase}",
        "a\n\n \na\r\na\n \n<#>",
        " ".join(generate_words(1, 60_000)),
    ]
    texts += [
        f"{phrase} {' '.join(generate_words(2, num_words))} {phrase}"
        for num_words in (41, 42)
    ] + ["\xa0" * 1_500_000]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    docs = make_documents(
        spark, [*texts, phrase, phrase], ids=[*range(len(texts)), -1, -1], lang=None
    )
    quality_df = evaluate_quality(docs, paths)
    assert (
        quality_df.count() == len(texts) + 2
        and quality_df.filter("base_failed AND kept").isEmpty()
    )
    counts_df = quality_df.select(quality_df.columns[:7]).distinct()
    assert_same_rows(
        counts_df.collect(), run_duckdb_query(QUALITY_COUNTS_SQL, docs.distinct())
    )
    blank_df = quality_df.filter("doc_id IN (0, 1, 2)").select(
        "reason", "fertility.token_entropy"
    )
    assert blank_df.collect() == [("too_short", [None, None])] * 3


def test_metrics_match_full_text_encoding_and_prose_passes_filter(spark, paths):
    model = SentencePieceProcessor(model_file=paths[0])
    texts = [*PROSE_SAMPLES.values(), PROSE_SAMPLES["Latin"] + " 1984 \U0001f9f6"]
    for row in evaluate_quality(make_documents(spark, texts), paths).collect():
        text = texts[row.doc_id]
        metrics = row.fertility[0]
        token_ids = model.encode(" ".join(words_of(text)))
        collision_prob = sum(
            count * (count - 1) for count in Counter(token_ids).values()
        ) / (len(token_ids) * (len(token_ids) - 1))
        assert (row.kept, row.script, metrics.n_tokens) == (
            True,
            list(PROSE_SAMPLES)[row.doc_id % 3],
            len(token_ids),
        )
        assert metrics.chars_per_token == sum(map(str.isalpha, text)) / (
            len(token_ids) - sum(map(str.isdigit, text))
        )
        assert metrics.byte_fallback_share == pytest.approx(
            sum(model.is_byte(token_ids)) / len(token_ids)
        )
        assert metrics.token_entropy == pytest.approx(-math.log2(collision_prob))


def test_tiktoken_token_and_byte_fallback_metrics_match_tokenizer():
    text = f"{PROSE_SAMPLES['Greek']} it's so."
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    with open(vocabulary_path("byte_bpe_50k.tiktoken"), "rb") as rank_file:
        (metrics,) = FertilityMeter(".tiktoken", [], rank_file.read())(
            split_words(pa.array([text]))
        ).to_pylist()
    tokens = [
        tokenizer.decode([token_id]) for token_id in tokenizer.encode(f" {text}").ids
    ]
    assert metrics["n_tokens"] == len(tokens)
    assert (
        metrics["byte_fallback_share"]
        == sum("\ufffd" in token for token in tokens) / len(tokens)
        > 0
    )
    assert metrics["chars_per_token"] == sum(map(str.isalpha, text)) / len(tokens)


def test_each_rule_rejects_low_quality_text_regardless_of_duplicates(spark, paths):
    # Synthetic, deliberately corrupted texts, keyed by expected rejection reason.
    words = generate_words(99, 300)
    low_quality_texts = {
        "chars_per_token": " ".join(
            f"{word}{'#*$%&~^'[i % 7] * 3};" for i, word in enumerate(words)
        ),
        "token_entropy": " ".join(word for word in words[:6] for _ in range(7)),
        "too_short": "only a few words",
        "repetitive": " ".join(words[:20] * 3),
    }
    texts = [
        *low_quality_texts.values(),
        *[low_quality_texts["chars_per_token"]] * 100,
        *(" ".join(generate_words(n, 300)) for n in range(40)),
    ]
    docs = make_documents(spark, texts)
    reasons = collect_by_key(evaluate_quality(docs, paths), "reason")
    assert [reasons[doc_id] for doc_id in range(len(texts))] == [
        *low_quality_texts,
        *["chars_per_token"] * 100,
        *[None] * 40,
    ]
    filtered_df = filter_by_quality(docs, paths)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 40

    emoji_text = " ".join(
        word + chr(0x1F9C0 + i) * (i % 5 == 0)
        for i, word in enumerate(PROSE_SAMPLES["Latin"].split())
    )
    assert (
        evaluate_quality(make_documents(spark, [emoji_text], ids=[None]), paths)
        .first()
        .reason
        == "byte_fallback_share"
    )


def test_filter_decisions_match_dataset_labels(spark):
    quality_df = queries.quality_rules(spark, require_dataset_dir("sf0.1")).filter(
        "NOT base_failed"
    )
    labelled_df = quality_df.join(
        queries.read_corpus_table(spark, require_dataset_dir("sf0.1"), "labels"),
        "doc_id",
    )
    pass_rates = collect_by_key(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int")).alias("share")),
        "share",
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03, pass_rates


def test_empty_input_returns_empty_result(spark, paths):
    assert filter_by_quality(make_documents(spark, []), paths).collect() == []
