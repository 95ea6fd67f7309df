"""Encode full texts as token ids or token spans, using vocabularies loaded from files."""

import base64
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from fallreach.llm.arrays import Words, flatten_bytes, offsets, run_sums, to_numpy
from fallreach.llm.columns import ASCII_SPACE

CACHE_BYTES = 64 << 20
_TEXTS_PER_CALL = 2048

# Pre-tokenization pattern for GPT-2 style vocabularies. Whitespace is consumed 256 characters at a time, which
# produces the same matches but keeps a run of millions from exhausting the backtracking stack.
BYTE_PAIR_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:(?>\s{256}))*\s+(?!\S)|\s+"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in `folder`, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class IdEncoder:
    """Encodes texts as token ids using a `tokenizers` definition, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a word's encoding does not depend on its
    context. Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.string()), self._encode([])
        self._by_word = self._discards_space()

    def _encode(self, texts: list[str]) -> pa.ListArray:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded)],
            pa.list_(pa.uint32()),
        )

    def _discards_space(self) -> bool:
        words = ["It's", "New", "York,", "(", "19", "84", "é!"]
        expected_ids = self._encode(words).flatten().to_pylist()
        separators = [*ASCII_SPACE, ASCII_SPACE]
        return all(
            ids == expected_ids
            for ids in self._encode(
                [sep + sep.join(words) for sep in separators]
            ).to_pylist()
        )

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return each word's cache index."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocab_idx = to_numpy(pc.index_in(self._words, vocabulary).fill_null(-1))
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        uncached_words = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(uncached_words.to_pylist())]
        )
        return cache_idx

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._by_word:
            words = Words.of(pc.ascii_split_whitespace(texts))
            cache_idx = self._learn(words.vocabulary.cast(pa.string()))
            ids = self._ids.take(cache_idx[words.codes])
            encodings_per_text = words.counts
        else:
            ids = self._encode(texts.to_pylist())
            encodings_per_text = np.ones(len(texts), np.int64)
        return to_numpy(ids.flatten()), run_sums(
            to_numpy(ids.value_lengths()), encodings_per_text
        )


class SpanEncoder:
    """Computes the character span of each token, using a byte-level vocabulary in tiktoken format."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end as code point offsets into the concatenated texts.

        Tokens reproduce a text's bytes exactly, so offsets follow from their byte lengths. A token that
        contains part of a multi-byte character spans that whole character.
        """
        ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts.to_pylist()
        ]
        byte_offsets = offsets(self._sizes[np.concatenate(ids)])
        cumulative_chars = np.cumsum(flatten_bytes(texts)[0] & 0xC0 != 0x80)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )
