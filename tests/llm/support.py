"""Helpers for testing with small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "size key node root group part parts row doc new page one order count before target taken weight identity times "
    "epoch language reason kept n_words component_id length piece start ids canonical possible _block _group a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no\xa0break\u2003here\x1f\x85",
    "\U0001f9f6 E\u0301 İ ẞ\x00",
]

_SYLLABLES = "an be cor da el fi gu ha is jo ka lem mo nu or pra qui ros sa tel um ver wo xi ya zen".split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    schema: str,
    num_partitions: int = 3,
) -> DataFrame:
    """Build a multi-partition DataFrame via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMN_NAMES` as string columns to expose name collisions."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] | None = None,
    ids: Sequence[int | None] | None = None,
    lang: str | None = "en",
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns added. IDs start at 0 unless `ids` is given."""
    inputs = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    rows = [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text, source in inputs
    ]
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def words_of(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def run_duckdb_query(sql: str, docs: DataFrame) -> list[tuple[Any, ...]]:
    """Run `sql` in DuckDB with `docs` registered as the `documents` table and return the rows."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.execute(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
