"""A keyed permutation of arrays of bounded integers, implemented as a column expression.

Uses an alternating mixed-radix Feistel network (Black and Rogaway, 2002). Rounds alternate between even and odd
indices: each value in one half is shifted, modulo its radix, by an offset derived with SHA-256 from the key and the
other half. Every round is invertible, so distinct inputs never collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    concat_ws,
    conv,
    get,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from stallwatch.llm.expressions import bind_once

NUM_ROUNDS = 10


def bounded_field(value: Column, low: int, high: int) -> Column:
    """Build a field whose permuted value stays between `low` and `high`, inclusive."""
    return struct(
        value.cast("long").alias("value"),
        lit(low).alias("low"),
        lit(high - low + 1).alias("radix"),
    )


def permute(fields: Column, key: Column) -> Column:
    """Return the values that an array of `bounded_field` structs maps to under the string `key`."""
    return bind_once(
        fields,
        lambda fields: bind_once(
            _keyed_digest(key, fields["radix"]),
            lambda key: _apply_feistel_network(fields, key),
        ),
    )


def _apply_feistel_network(fields: Column, key: Column) -> Column:
    def apply_round(state: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_value(value: Column, index: Column, seed: Column) -> Column:
            offset = conv(
                substring(_keyed_digest(seed, array(index)), 1, 15), 16, 10
            ).cast("long")
            return when(is_fixed(index), value).otherwise(
                (value + offset) % get(fields, index)["radix"]
            )

        seed = _keyed_digest(
            key,
            array_prepend(
                F.filter(state, lambda _, index: is_fixed(index)), round_number
            ),
        )
        return bind_once(
            seed,
            lambda seed: transform(
                state, lambda value, index: shift_value(value, index, seed)
            ),
        )

    rounds = sequence(lit(1).cast("long"), lit(NUM_ROUNDS).cast("long"))
    final_state = aggregate(
        rounds,
        transform(fields, lambda field: field["value"] - field["low"]),
        apply_round,
    )
    return zip_with(final_state, fields, lambda value, field: value + field["low"])


def _keyed_digest(key: Column, values: Column) -> Column:
    return sha2(concat_ws(",", key, values.cast("array<string>")), 256)
