"""Pure-Python reference implementations for scoring a single text with a fitted classifier."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

from fallreach.llm.toxicity import PASSAGE_WORDS


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def reference_toxicity(model, text):
    def word_weight(word):
        stems = (f"{word[:size]}*" for size in range(3, min(len(word), 8) + 1))
        return sum(model.weights.get(term, 0) for term in (word, *stems))

    def sum_weights(tokens, weight_fn):
        return sum(
            weight_fn(word) * math.sqrt(count)
            for word, count in Counter(tokens).items()
        )

    words = re.findall(r"[^\W_]+", text.replace("İ", "i").lower())
    stride = PASSAGE_WORDS // 2
    document_score = sum_weights(words, word_weight) * math.sqrt(
        100 / (len(words) + 100)
    )
    passages = (
        words[start : start + PASSAGE_WORDS]
        for start in range(0, len(words) + 1, stride)
    )
    max_passage_score = max(
        sum_weights(passage, lambda word: max(word_weight(word), 0))
        for passage in passages
    )
    return sigmoid(
        max(
            model.intercept + document_score,
            model.passage_intercept + model.passage_slope * max_passage_score,
        )
    )


def kind_of(character):
    category = unicodedata.category(character)[0]
    if category in "LMN":
        return "digit" if category == "N" else "letter"
    return (
        "punctuation" if character in ".,;:!?'\"()-–—‘’“”«»¿¡…、。，！？" else "symbol"
    )


def share(items, test):
    return sum(map(test, items)) / max(len(items), 1)


def duplicate_fraction(items):
    return (len(items) - len(set(items))) / max(len(items), 1)


def reference_statistics(text):
    words = text.split()
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    characters = "".join(words)
    bigrams = list(pairwise(words))
    kind_counts = [Counter(map(kind_of, word)) for word in words]
    statistics = {
        "characters": len(characters),
        "words": len(words),
        "lines": len(lines),
        "word_length": share(words, len),
        "line_length": len(words) / max(len(lines), 1),
        "capital_share": share(
            [char for char in characters if kind_of(char) == "letter"], str.isupper
        ),
        "short_word_share": share(words, lambda word: len(word) <= 3),
        "letterless_word_share": share(
            kind_counts, lambda counts: not counts["letter"]
        ),
        "cluttered_word_share": share(
            kind_counts, lambda counts: counts["punctuation"] + counts["symbol"] > 1
        ),
        "distinct_word_share": len(set(words)) / max(len(words), 1),
        "top_word_share": max(Counter(words).values(), default=0) / max(len(words), 1),
        "stutter_share": share(bigrams, lambda bigram: bigram[0] == bigram[1]),
        "repeated_pair_share": duplicate_fraction(bigrams),
        "repeated_line_share": duplicate_fraction(lines),
        "sentence_line_share": share(lines, lambda line: line[-1] in '.!?"”»。！？'),
    }
    for kind in ("letter", "digit", "punctuation", "symbol"):
        statistics[f"{kind}_share"] = sum(counts[kind] for counts in kind_counts) / max(
            len(characters), 1
        )
    return statistics


def reference_quality(model, text):
    statistics = reference_statistics(text)

    def matches_rule(rule):
        return all(
            (statistics[name] > threshold) == above for name, above, threshold in rule
        )

    return sigmoid(
        model.intercept
        + sum(weight for rule, weight in model.rules.items() if matches_rule(rule))
    )
