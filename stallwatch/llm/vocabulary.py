"""Run public tokenizers on executors, with caching so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from stallwatch.llm.words import EncodedWords

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 256 << 20
CACHE_BYTES = 64 << 20

_ENCODE_BATCH_SIZE = 256


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_vocabulary[Loaded](
    spark: SparkSession, path: str, load: Callable[[bytes], Loaded]
) -> Callable[[], Loaded]:
    """Broadcast a vocabulary file and return an executor-side getter that caches `load(content)` across tasks."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, which is too large for a vocabulary."
        )
    broadcast_var = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> Loaded:
        if "loaded" not in broadcast_var.value:
            broadcast_var.value["loaded"] = load(broadcast_var.value["content"])
        return broadcast_var.value["loaded"]

    return get_or_load


class CachedWordEncoder:
    """Encode texts as token ids using a per-word cache. The tokenizer must encode each word independently.

    `encode` returns the token ids for each word in a list. Most words have been seen before, so their ids are read
    from the cache, which is cleared when it exceeds `cache_bytes`.
    """

    def __init__(
        self, encode: Callable[[list[str]], Sequence], cache_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        token_ids = self._look_up(words.distinct.cast(pa.string())).take(words.codes)
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices

        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        words_to_encode = cache_misses.to_numpy(zero_copy_only=False).tolist()
        encoded_batches = (
            pa.array(
                self._encode(words_to_encode[start : start + _ENCODE_BATCH_SIZE]),
                self._ids.type,
            )
            for start in range(0, len(words_to_encode), _ENCODE_BATCH_SIZE)
        )
        self._ids, self._words = pa.concat_arrays(
            [self._ids, *encoded_batches]
        ), pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices)
