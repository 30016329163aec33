"""Weighted mixing of data sources, with an exact word budget per source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from stallwatch.llm.balancing import prepare_lookup_table
from stallwatch.llm.prefix_sums import (
    with_prefix_sums,
    with_range_partitioned_prefix_sums,
)
from stallwatch.llm.words import WORD_PATTERN, truncate_to_words, word_count
from stallwatch.operators.ranking import with_row_numbers, with_running_totals
from stallwatch.workspace import staged

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up weights by source name. Unlisted and null sources get `default`."""
    _validate_weights([*weights.values(), default])

    def with_weights(sources: DataFrame) -> DataFrame:
        entries = chain.from_iterable(
            (lit(name), lit(float(weight))) for name, weight in weights.items()
        )
        weight_map = create_map(*entries).cast("map<string, double>")
        return sources.withColumn(
            "weight",
            coalesce(try_element_at(weight_map, "source"), lit(float(default))),
        )

    return with_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)

    def with_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return with_row_numbers(sources, [col("source").asc_nulls_last()]).select(
            *sources.columns, weight.alias("weight")
        )

    return with_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not all(0 <= weight < float("inf") for weight in weights) or not any(weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )


def allocate_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Split `volume` times the total size into a `target` for each source (`source`, `source_size`, `weight`).

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed by weight. Sources
    reach their caps in order of limit / weight, so the final allocation per unit of weight is the maximum over all
    prefixes of capped sources. Running totals compute this for any number of sources.
    """
    sources = staged(
        sources.withColumn("limit", col("source_size") * float(max_epochs))
    )
    total_budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Sort descending so that each source's running totals cover itself and the sources that reach their caps later.
    sort_order = [(col("limit") / col("weight")).desc(), col("source")]
    totals = with_running_totals(
        sources.filter(col("weight") > 0), sort_order, ["limit", "weight"]
    )
    remaining_budget = total_budget - (col("limit_total") - col("limit_so_far"))
    budget_per_weight = (
        totals.agg(F.max(remaining_budget / col("weight_so_far"))).first()[0] or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least("limit", col("weight") * budget_per_weight).alias("target"),
    )


def _full_epochs() -> Column:
    return call_function(
        "div", F.round("target").cast("long"), greatest("source_size", lit(1))
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document (`doc_id`, `source`, `text`) across all epochs.

    Returns `doc_id`, `size` (words), `source_size`, `target` (see `allocate_source_targets`), `taken`, `source` and
    `seed`. Each source contributes as many full epochs as fit its target. The final partial epoch selects documents
    in seeded hash order and truncates one of them, so `taken` sums to the rounded target. Only sizes are shuffled.

    Null or blank text has size 0 and contributes nothing. Null is treated as a regular source. Duplicate rows count as
    separate documents, and rows that share an id, including null, are selected smallest first. Long texts are counted
    in full. Extra columns are ignored regardless of name. Empty input produces an empty plan.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative and max_epochs must be positive.")
    doc_sizes = staged(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    sources = weighting(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    keyed = doc_sizes.withColumn("seed", lit(seed)).withColumn(
        "key", xxhash64("seed", "doc_id")
    )
    targets = allocate_source_targets(sources, volume, max_epochs)
    prefix_sums = with_prefix_sums(
        keyed, "source", "key", "size", ties=["doc_id", "size"], facts=targets
    )

    last_epoch_budget = F.round("target").cast("long") - _full_epochs() * col(
        "source_size"
    )
    sampled_words = _full_epochs() * col("size") + least(
        greatest(last_epoch_budget - col("before"), lit(0)), "size"
    )
    return prefix_sums.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "seed",
    )


def _compute_source_cutoffs(plan: DataFrame) -> DataFrame:
    """Return each source's full `epochs`, the cutoff `key` of its partial epoch, and the words `left` for that key."""
    epochs = col("epochs")
    group_keys = [
        xxhash64("source").alias("source"),
        xxhash64("seed", "doc_id").alias("key"),
        "seed",
        "epochs",
    ]
    return (
        plan.filter(col("size") > 0)
        .withColumn("epochs", _full_epochs())
        .groupBy(*group_keys)
        .agg(
            F.sum("size").alias("size"),
            F.sum("taken").alias("taken"),
            count("*").alias("rows"),
        )
        .withColumn("left", col("taken") - epochs * col("size"))
        .filter(col("left") < col("size"))
        .groupBy("source")
        .agg(F.min(struct("key", "seed", "epochs", "left", "rows")).alias("cut"))
        .select("source", "cut.*")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with the columns of `docs` and one row for each time `plan` samples a document.

    Each document's hash is compared with its source's cutoff, which avoids shuffling text by id. Repeated documents
    keep their `doc_id`, and the one row per source that exhausts the budget has its `text` truncated to fit.
    Documents with no words are dropped.
    """
    cutoffs = prepare_lookup_table(_compute_source_cutoffs(plan))
    text = col("doc.text")
    remaining_words = col("left")
    non_blank_docs = docs.filter(col("text").rlike(WORD_PATTERN))
    joined = non_blank_docs.select(
        xxhash64("source").alias("source"), struct("*").alias("doc")
    ).join(cutoffs, "source")
    doc_key = xxhash64("seed", "doc.doc_id")
    size = word_count(text)
    at_cutoff = doc_key == col("key")
    if not cutoffs.filter(col("rows") > 1).isEmpty():
        # Rows with a duplicate id at the cutoff consume the remaining budget in size order.
        tied = with_range_partitioned_prefix_sums(
            joined.filter(at_cutoff).withColumn("size", size),
            "source",
            ["size"],
            "size",
        )
        joined = joined.filter(~at_cutoff).union(
            tied.withColumn("left", remaining_words - col("before")).select(
                *joined.columns
            )
        )

    num_copies = col("epochs") + (
        (doc_key < col("key")) | at_cutoff & (remaining_words > 0)
    ).cast("long")
    repeated = joined.withColumn(
        "epoch",
        explode(when(num_copies > 0, sequence(lit(1).cast("long"), num_copies))),
    )
    needs_truncation = (
        at_cutoff & (col("epoch") > col("epochs")) & (remaining_words < size)
    )
    sampled_text = when(
        needs_truncation, truncate_to_words(text, remaining_words)
    ).otherwise(text)
    return repeated.withColumn(
        "doc", col("doc").withField("text", sampled_text)
    ).select("doc.*")
