"""Extract terms (words and their prefix stems) from text. Stems end with a wildcard, as in `idiot*`."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, substring

from fallreach.llm.arrays import (
    Columns,
    Words,
    map_texts,
    offsets,
    concat_ranges,
    run_sums,
    to_numpy,
)

STEM_LENGTHS = range(3, 9)

# Smoothing constant added to each text's word count so that one word cannot dominate a very short text.
_PADDING_WORDS = 100

# Cap on the occurrences of a term that a single text contributes as evidence.
_MAX_MENTIONS = 3
_MIN_DOC_FREQUENCY = 2

_SUM_COLUMNS = ("mentions", "marked", "marked_texts", "checksum")


def _tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words. The regex runs only on distinct whitespace-delimited tokens."""
    raw_tokens = Words.of(pc.ascii_split_whitespace(texts))
    words = Words.of(
        pc.split_pattern_regex(pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+")
    )
    lengths = words.counts[raw_tokens.codes]
    codes = words.codes[concat_ranges(offsets(words.counts)[raw_tokens.codes], lengths)]
    return Words(
        words.vocabulary.cast(pa.string()), codes, run_sums(lengths, raw_tokens.counts)
    )


def validate_terms(terms: Sequence[str]) -> None:
    """Raise ValueError for terms that can never match a word."""
    for term in terms:
        if (
            term != term.lower()
            or " " in term
            or term.endswith("*")
            and len(term) - 1 not in STEM_LENGTHS
        ):
            raise ValueError(
                f"{term!r} is not a lower-case word, or a stem of 3 to 8 characters"
            )


class BagOfWords:
    """Sparse word counts for a batch, stored as parallel `text`, `word` and `times` arrays, plus each word's terms."""

    def __init__(self, texts: pa.Array):
        words = self._words = _tokenize_words(texts)
        self.texts, self.lengths, (self.text, self.word, self.times) = (
            texts,
            words.counts,
            words.tally(),
        )
        word_lengths = pc.utf8_length(words.vocabulary)
        forms = [words.vocabulary]
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(words.vocabulary, stem_length, 2**31 - 1, "*")
            forms.append(
                pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
            )
        self._forms = pa.concat_arrays(forms)

    def _by_word(self, indices: pa.Array) -> np.ndarray:
        return to_numpy(indices.fill_null(-1)).reshape(len(STEM_LENGTHS) + 1, -1)

    def places(self, terms: Sequence[str]) -> np.ndarray:
        """Return the indices in `terms` of each word and its stems, one column per word, with -1 for no match."""
        return self._by_word(pc.index_in(self._forms, pa.array(terms, pa.string())))

    def all_terms(self) -> tuple[pa.Array, np.ndarray]:
        """Return the batch's distinct terms and their index matrix, in the same format as `places`."""
        encoded = self._forms.dictionary_encode()
        return encoded.dictionary, self._by_word(encoded.indices)

    def prominence(self) -> np.ndarray:
        """Return the square root of each word's relative frequency, scaled to about 1 for a single-word text."""
        return np.sqrt(
            self.times * _PADDING_WORDS / (self.lengths[self.text] + _PADDING_WORDS)
        )

    def heaviest_passages(self, weights: np.ndarray, window_size: int) -> np.ndarray:
        """Return each text's maximum sliding-window score, given one non-negative weight per vocabulary word.

        Windows span `window_size` words and overlap by half, covering the full text. Each word contributes its weight
        times the square root of its count in the window. Contributions are rounded to integers, so sums are order-independent.
        """
        codes = self._words.codes
        stride = window_size // 2
        vocab_size = max(len(weights), 1)
        positions = np.flatnonzero((weights > 0)[codes])
        window_counts = self.lengths // stride + 2
        text_ids = np.searchsorted(offsets(self.lengths), positions, "right") - 1
        window_ids = (
            offsets(window_counts)[text_ids]
            + (positions - offsets(self.lengths)[text_ids]) // stride
        )
        keys, word_counts = np.unique(
            np.add.outer((0, 1), window_ids) * vocab_size + codes[positions],
            return_counts=True,
        )
        scores = np.bincount(
            keys // vocab_size,
            np.rint(weights[keys % vocab_size] * np.sqrt(word_counts)),
            window_counts.sum(),
        )
        return np.maximum.reduceat(scores, offsets(window_counts)[:-1])

    def per_term(
        self, term_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum `values`, one per (text, word) pair, by text and term. Returns (text indices, term indices, sums)."""
        term_ids = term_indices[:, self.word]
        num_terms = int(term_indices.max(initial=0)) + 1
        entries = np.nonzero(term_ids >= 0)[1]
        keys, group_ids = np.unique(
            self.text[entries] * num_terms + term_ids[term_ids >= 0],
            return_inverse=True,
        )
        return *np.divmod(keys, num_terms), np.bincount(
            group_ids, values[entries], len(keys)
        )


def _count_mentions(batch: pa.RecordBatch) -> Columns:
    bags = BagOfWords(batch["text"])
    terms, term_indices = bags.all_terms()
    text_ids, term_ids, word_counts = bags.per_term(
        term_indices, np.ones(len(bags.word))
    )
    mentions = np.minimum(word_counts, _MAX_MENTIONS)
    labels = to_numpy(batch["label"])[text_ids]
    sums = zip(
        _SUM_COLUMNS,
        [mentions, mentions * labels, labels, word_counts * bags.lengths[text_ids]],
    )
    return {"term": terms} | {
        name: np.bincount(term_ids, values, len(terms)) for name, values in sums
    }


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the `max_terms` terms most associated with label 1, given examples with `text` and a `label` in [0, 1].

    The result has `term`, `precision` (the fraction of its mentions with label 1) and `evidence` (the
    log-likelihood ratio against mentions being independent of the label). Terms that share a prefix and
    match the same words are deduplicated, keeping the most specific.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    positive_llr = f"marked * ln(precision / {base_rate}D)"
    negative_llr = (
        f"coalesce((mentions - marked) * ln((1 - precision) / (1 - {base_rate}D)), 0)"
    )
    return (
        map_texts(
            examples,
            _count_mentions,
            ", ".join(["term string", *(f"{name} double" for name in _SUM_COLUMNS)]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("precision", expr("marked / mentions"))
        .filter(
            (col("marked_texts") >= _MIN_DOC_FREQUENCY) & (col("precision") > base_rate)
        )
        .groupBy(substring("term", 1, STEM_LENGTHS[0]), "precision", *_SUM_COLUMNS)
        .agg(
            expr(
                "max(struct(NOT endswith(term, '*'), length(term), term)).term AS term"
            )
        )
        .selectExpr(
            "term",
            "precision",
            f"round({positive_llr} + {negative_llr}, 3) AS evidence",
        )
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
