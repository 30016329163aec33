"""Deterministic pseudo-random values derived only from a seed, a salt and the row key.

`rand()` depends on row position, so a task retry or a different file layout would change its results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


@dataclass(frozen=True)
class SeededSampler:
    """Hash-based sampler for rows identified by the `key` columns. Different salts give independent values."""

    key: Sequence[str]
    seed: int = SEED

    def bits(self, salt: str) -> Column:
        """Return 64 pseudo-random bits as a bigint."""
        return xxhash64(lit(self.seed), lit(salt), *self.key)

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 11) / float(2**53)

    def integer(self, salt: str, upper_bound: Column | int) -> Column:
        """Return a pseudo-random integer in [0, `upper_bound`)."""
        return pmod(self.bits(salt), lit(upper_bound))
