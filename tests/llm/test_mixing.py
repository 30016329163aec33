"""Test source targets against an iterative reference allocation, exact word budgets, and the mixed corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallwatch.llm import queries
from stallwatch.llm.mixing import (
    apply_mix,
    named_weights,
    plan_mix,
    round_robin_weights,
    allocate_source_targets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_words,
    table,
    words_of,
)
from tests.support import collect_by_key, require_dataset_dir


def compute_expected_allocation(sizes, weights, volume, max_epochs):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: weight
            and remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan_rows):
    sizes, sampled_words = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_expected_allocation(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
    assert set(
        Counter(
            row.source for row in plan_rows if row.size and row.taken % row.size
        ).values()
    ) <= {1}


@pytest.mark.parametrize(("volume", "max_epochs"), [(0.3, 1), (1.5, 2), (9, 2.5)])
def test_targets_match_iterative_capped_allocation(spark, volume, max_epochs):
    rng = random.Random(2)
    rows = [
        (f"s{n}", rng.choice([0, 10, 10, 500, 9000]), rng.choice([0.0, 1.0, 1.0, 7.5]))
        for n in range(200)
    ]
    targets_df = allocate_source_targets(
        table(spark, rows, "source string, source_size long, weight double"),
        volume,
        max_epochs,
    )
    expected = compute_expected_allocation(
        {row[0]: row[1] for row in rows},
        {row[0]: row[2] for row in rows},
        volume,
        max_epochs,
    )
    assert collect_by_key(targets_df, "target") == pytest.approx(expected)


def test_dataset_mix_meets_exact_word_budgets(spark):
    plan_df = queries.source_mix(spark, require_dataset_dir("sf0.01"))
    assert_meets_targets(plan_df.collect())
    assert not any(
        name in get_physical_plan(plan_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 100_000)),
        *(" ".join(generate_words(n, 2000)) for n in range(120)),
    ]
    sources = [
        ("hot", None, "hot", "", "Z", "\uff21", "\U0001f9f6")[n % 7]
        for n in range(len(texts))
    ]
    ids = [*range(len(texts) - 1), None]
    return make_documents(
        spark,
        texts + texts[7:10] + [None],
        [*sources, *sources[7:10], "blank"],
        ids + ids[7:10] + [500],
    )


def test_edge_case_plan_is_independent_of_partitioning(odd_docs):
    plan_rows = queries.plan_training_mix(odd_docs).collect()
    assert len(plan_rows) == odd_docs.count()
    assert_meets_targets(plan_rows)
    assert Counter(plan_rows) == Counter(
        queries.plan_training_mix(odd_docs.repartition(5, "text")).collect()
    )


def test_mix_word_counts_match_plan(odd_docs):
    plan_df = queries.plan_training_mix(odd_docs)
    mixed_df = apply_mix(odd_docs, plan_df)
    assert mixed_df.dtypes == odd_docs.dtypes
    original_texts = collect_by_key(odd_docs, "text")
    word_counts = Counter()
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text) and row["size"] == "size"
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(
        collect_by_key(
            plan_df.groupBy("doc_id").agg(F.sum("taken").alias("words")), "words"
        )
    )


def test_duplicates_at_cutoff_share_remaining_budget(spark):
    docs = make_documents(spark, ["a b c d "] * 5, ids=[7] * 5)
    mixed_df = apply_mix(docs, queries.plan_training_mix(docs))
    assert Counter(row.text for row in mixed_df.collect()) == {"a b c d ": 7, "a b": 1}


def test_apply_mix_does_not_shuffle_text(spark):
    docs = queries.read_corpus_table(spark, require_dataset_dir("sf0.001"), "documents")
    assert "hashpartitioning" not in get_physical_plan(
        apply_mix(docs, queries.plan_training_mix(docs))
    )


def test_named_weights_exclude_other_sources_and_seed_controls_sampling(spark):
    docs = make_documents(spark, ["a b"] * 300, ["books", "web", None] * 100)
    plans = [
        collect_by_key(
            plan_mix(docs, named_weights({"books": 3, "web": 1}), 0.2, seed=n), "taken"
        )
        for n in (1, 2)
    ]
    assert [sum(plans[0][n] for n in range(start, 300, 3)) for start in range(3)] == [
        90,
        30,
        0,
    ]
    assert plans[0] != plans[1]


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    assert apply_mix(docs, queries.plan_training_mix(docs)).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        round_robin_weights(weights)
