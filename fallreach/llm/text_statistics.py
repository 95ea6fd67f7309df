"""Document-level statistics that separate prose from low-quality text in any whitespace-delimited language."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fallreach.llm.arrays import (
    Words,
    flatten_bytes,
    run_ids,
    iter_text_slices,
    to_numpy,
)

STATISTICS = {
    "characters": "code points other than white space",
    "words": "runs of such code points",
    "lines": "lines that are not blank",
    "word_length": "characters per word",
    "line_length": "words per line",
    "letter_share": "characters that are letters",
    "capital_share": "letters that are capitals",
    "digit_share": "characters that are digits",
    "punctuation_share": "characters that are the usual marks of prose",
    "symbol_share": "characters that are none of these",
    "short_word_share": "words of up to three characters",
    "letterless_word_share": "words without a letter",
    "cluttered_word_share": "words with several marks or symbols",
    "distinct_word_share": "words that have not come before",
    "top_word_share": "words that are the commonest one",
    "stutter_share": "words that repeat the one just before",
    "repeated_pair_share": "pairs of neighbouring words that have come before",
    "repeated_line_share": "lines that have come before",
    "sentence_line_share": "lines that end as sentences do",
}

_PROSE_PUNCTUATION = ".,;:!?'\"()-–—‘’“”«»¿¡…、。，！？"
_SENTENCE_TERMINATORS = '.!?"”»。！？'
_SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL = _KINDS = range(5)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    return _MARK if character in _PROSE_PUNCTUATION else _SYMBOL


def _count_character_classes(vocabulary: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per character class and one column per word."""
    code_points = np.frombuffer(
        flatten_bytes(vocabulary)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.bincount(code_points)
    class_lookup[class_lookup > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(class_lookup)
    ]
    flat_indices = class_lookup[code_points] * len(vocabulary) + run_ids(
        to_numpy(pc.utf8_length(vocabulary))
    )
    return np.bincount(flat_indices, minlength=len(_KINDS) * len(vocabulary)).reshape(
        len(_KINDS), -1
    )


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    (text_idx, word_idx, frequencies), class_counts = (
        words.tally(),
        _count_character_classes(words.vocabulary),
    )
    letter_counts = class_counts[_SMALL] + class_counts[_CAPITAL]
    word_lengths = class_counts.sum(axis=0)
    max_frequency = np.zeros_like(words.counts)
    np.maximum.at(max_frequency, text_idx, frequencies)

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_idx, frequencies * per_word[word_idx], len(words.counts)
        )

    total_chars = sum_per_text(word_lengths)
    total_letters = sum_per_text(letter_counts)
    return {
        "characters": total_chars,
        "words": words.counts,
        "word_length": _share(total_chars, words.counts),
        "letter_share": _share(total_letters, total_chars),
        "capital_share": _share(sum_per_text(class_counts[_CAPITAL]), total_letters),
        "digit_share": _share(sum_per_text(class_counts[_DIGIT]), total_chars),
        "punctuation_share": _share(sum_per_text(class_counts[_MARK]), total_chars),
        "symbol_share": _share(sum_per_text(class_counts[_SYMBOL]), total_chars),
        "short_word_share": _share(sum_per_text(word_lengths <= 3), words.counts),
        "letterless_word_share": _share(sum_per_text(letter_counts == 0), words.counts),
        "cluttered_word_share": _share(
            sum_per_text(class_counts[_MARK] + class_counts[_SYMBOL] > 1), words.counts
        ),
        "distinct_word_share": _share(
            np.bincount(text_idx, minlength=len(words.counts)), words.counts
        ),
        "top_word_share": _share(max_frequency, words.counts),
    }


def _pair_statistics(words: Words) -> dict[str, np.ndarray]:
    text_idx = run_ids(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    bigram_counts = np.maximum(words.counts - 1, 0)
    same_text = text_idx[1:] == text_idx[:-1]
    text_idx = text_idx[1:][same_text]
    first = words.codes[:-1][same_text]
    second = words.codes[1:][same_text]
    keys = np.sort((text_idx * vocab_size + first) * vocab_size + second)
    return {
        "stutter_share": _share(
            np.bincount(text_idx[first == second], minlength=len(bigram_counts)),
            bigram_counts,
        ),
        "repeated_pair_share": _share(
            np.bincount(
                text_idx[1:][keys[1:] == keys[:-1]], minlength=len(bigram_counts)
            ),
            bigram_counts,
        ),
    }


def _line_statistics(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    lines = Words.of(
        pa.ListArray.from_arrays(
            raw_lines.offsets, pc.utf8_trim_whitespace(raw_lines.values)
        )
    )
    ends_sentence = to_numpy(
        pc.is_in(
            pc.utf8_slice_codeunits(lines.vocabulary, -1),
            pa.array(_SENTENCE_TERMINATORS, texts.type),
        )
    )
    text_idx, line_idx, frequencies = lines.tally()
    return {
        "lines": lines.counts,
        "line_length": _share(word_counts, lines.counts),
        "repeated_line_share": _share(
            np.bincount(text_idx, frequencies - 1, len(texts)), lines.counts
        ),
        "sentence_line_share": _share(
            np.bincount(text_idx, frequencies * ends_sentence[line_idx], len(texts)),
            lines.counts,
        ),
    }


def _compute_slice_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(pc.utf8_split_whitespace(texts))
    stats = (
        _word_statistics(words)
        | _pair_statistics(words)
        | _line_statistics(texts, words.counts)
    )
    return pa.StructArray.from_arrays(
        [stats[name].astype(np.float64) for name in STATISTICS], list(STATISTICS)
    )


def _measure(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_slice_statistics(texts[row_slice])
            for row_slice in iter_text_slices(texts)
        ]
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` for a non-null text column. Ratios with a zero denominator are 0."""
    return arrow_udf(_measure, ", ".join(f"{name} double" for name in STATISTICS))(text)
