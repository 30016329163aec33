from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from stallwatch.llm.vocabulary import TOKENIZER_DIR_ENV_VAR


@pytest.fixture
def without_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """Return a session with broadcast joins disabled."""
    monkeypatch.setattr("stallwatch.llm.balancing.MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def vocabularies() -> None:
    """Skip the test if the tokenizer vocabulary directory is not configured."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} is not set.")
