"""Tokeniser fertility metrics. Public vocabularies are trained on ordinary prose, so these are cheap quality signals.

- `chars_per_token` counts letters per token and is low for symbol runs, tables and random strings. Numeric tokens
  are excluded: they are short in any text, and a few long numbers would penalise good prose.
- `byte_fallback_share` is the fraction of tokens with a partial character. It is high for binary data and broken
  encodings.
- `token_entropy` is low when a few tokens dominate the text. It is the Renyi entropy of order 2, in bits, computed
  from the probability that two tokens of the text are equal. Unlike Shannon entropy, it does not grow with length.

Each text is tokenised as its words with one space before each, so layout does not affect the metrics.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from stallwatch.llm.vocabulary import CachedWordEncoder
from stallwatch.llm.words import EncodedWords, offsets_to_segment_ids

FERTILITY_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")
FERTILITY_TYPE = f"struct<script: string, n_tokens: long, {', '.join(f'{name}: double' for name in FERTILITY_METRICS)}>"
OTHER_SCRIPT = "Other"

# Each worker holds one word cache per vocabulary.
_CACHE_BYTES = 16 << 20

# Pre-tokenisation pattern for byte-level BPE rank files. The usual lookahead after whitespace is omitted: single
# words do not need it, and a long run of Unicode spaces would overflow the regex engine's stack.
_TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)

# Matches an incomplete UTF-8 letter at the end of a token. Other lead bytes start symbols and emoji.
_INCOMPLETE_UTF8_LETTER = re.compile(
    rb"(?:[\xc3-\xdf]|[\xe0\xe1\xe3-\xed][\x80-\xbf]?)\Z"
)

# A function that encodes each word as token ids, and the bytes of every token indexed by id.
_Vocabulary = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def _load_sentencepiece_vocabulary(content: bytes) -> _Vocabulary:
    model = SentencePieceProcessor(model_proto=content)
    pieces = enumerate(model.id_to_piece(list(range(model.vocab_size()))))
    tokens = [
        bytes.fromhex(piece[3:-1]) if model.is_byte(token_id) else piece.encode()
        for token_id, piece in pieces
    ]
    return lambda words: model.encode(words, num_threads=1), tokens


def _load_tiktoken_vocabulary(content: bytes) -> _Vocabulary:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encode = Encoding(
        "ranks",
        pat_str=_TIKTOKEN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary
    return lambda words: [encode(f" {word}") for word in words], sorted(
        ranks, key=ranks.get
    )


_VOCABULARY_LOADERS = {
    ".model": _load_sentencepiece_vocabulary,
    ".tiktoken": _load_tiktoken_vocabulary,
}


class FertilityMeter:
    """Computes fertility metrics from a vocabulary file's `content` and detects which of `scripts` has most letters."""

    def __init__(self, suffix: str, scripts: Sequence[str], content: bytes) -> None:
        encode, tokens = _VOCABULARY_LOADERS[suffix](content)
        self._encode = CachedWordEncoder(encode, _CACHE_BYTES)
        self._scripts = [
            OTHER_SCRIPT,
            *(script for script in scripts if script != OTHER_SCRIPT),
        ]
        decoded_tokens = pa.array([token.decode(errors="ignore") for token in tokens])

        def count_matches(pattern: str) -> np.ndarray:
            return pc.count_substring_regex(decoded_tokens, pattern).to_numpy()

        # A letter split across several tokens is counted in the first.
        ends_mid_letter = np.array(
            [bool(_INCOMPLETE_UTF8_LETTER.search(token)) for token in tokens]
        )
        self._is_partial = pc.binary_length(decoded_tokens).to_numpy() < list(
            map(len, tokens)
        )
        self._letters = count_matches(r"[\pL\pM]") + ends_mid_letter
        self._is_number = count_matches(r"\pN") > 0
        self._script = np.argmax(
            [
                ends_mid_letter,
                *(count_matches(rf"\p{{{script}}}") for script in self._scripts[1:]),
            ],
            axis=0,
        )

    def __call__(self, words: EncodedWords) -> pa.StructArray:
        """Return one `FERTILITY_TYPE` struct per text. Metrics are null for texts without words."""
        ids, bounds = self._encode(words)
        n_tokens = np.diff(bounds)
        keys, counts = np.unique(
            offsets_to_segment_ids(bounds) << 32 | ids, return_counts=True
        )
        doc_indices = keys >> 32
        token_ids = keys & 0xFFFFFFFF

        def sum_by_doc(per_token: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, counts * per_token, len(n_tokens))

        letter_counts = np.zeros((len(n_tokens), len(self._scripts)), np.int64)
        np.add.at(
            letter_counts.reshape(-1),
            doc_indices * len(self._scripts) + self._script[token_ids],
            counts * self._letters[token_ids],
        )
        n_pairs = n_tokens * (n_tokens - 1.0)
        n_equal_pairs = sum_by_doc(counts - 1)
        divisor = np.maximum(n_tokens, 1)
        metrics = (
            sum_by_doc(self._letters[token_ids])
            / np.maximum(n_tokens - sum_by_doc(self._is_number[token_ids]), 1),
            sum_by_doc(self._is_partial[token_ids]) / divisor,
            np.log2(np.maximum(n_pairs, 1) / np.maximum(n_equal_pairs, 1)),
        )
        dominant_script = pa.array(self._scripts).take(letter_counts.argmax(axis=1))
        fields = [
            dominant_script,
            n_tokens,
            *(pa.array(values, mask=n_tokens == 0) for values in metrics),
        ]
        return pa.StructArray.from_arrays(
            fields, ["script", "n_tokens", *FERTILITY_METRICS]
        )
