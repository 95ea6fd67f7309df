"""Cheap, noisy labeling functions for toxicity. Each either votes for its fixed class or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fallreach.llm.arrays import to_numpy
from fallreach.llm.terms import BagOfWords, validate_terms, select_discriminative_terms

MAX_MINED_TERMS = 2000

# Minimum evidence for a mined term, in nats. About one term in a million reaches it by chance.
_MIN_EVIDENCE = 11
_PRECISION_THRESHOLDS = {"sure": 0.95, "likely": 0.75, "possible": 0.5}


@dataclass(frozen=True)
class Lexicon:
    """Votes when the words matching `terms` reach both the count `least_words` and the fraction `least_share`."""

    name: str
    terms: Sequence[str]
    least_words: int = 1
    least_share: float = 0.0
    toxic: bool = True

    def __post_init__(self):
        validate_terms(self.terms)


@dataclass(frozen=True)
class Pattern:
    """Votes when a regular expression (RE2 syntax) matches anywhere in a text."""

    name: str
    expression: str
    toxic: bool = True


LabelingFunction = Lexicon | Pattern

# Common categories of abusive English, plus two signals of non-toxic text.
ENGLISH_LABELING_FUNCTIONS = (
    Lexicon(
        "name_calling",
        "buffoon* clown cretin* dimwit* fool idiot* imbecil* jerk loser* moron* scumbag*".split(),
    ),
    Lexicon(
        "contempt",
        "brainless despicable disgusting dumb pathetic repulsive stupid* vile worthless".split(),
    ),
    Lexicon(
        "dehumanising",
        "cockroaches filth garbage lowlife* parasites scum subhuman* trash vermin".split(),
    ),
    Lexicon(
        "profanity",
        "arsehole* asshole* bastard* bitch* bullshit* dickhead* fuck* shit shitty wanker*".split(),
    ),
    Pattern(
        "personal_attack",
        r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:will|'ll|going to|gonna) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|drop dead|(?:nobody|no one) (?:likes|wants) you)\b",
    ),
    Pattern(
        "masked_word",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[i1]0t|m0r[o0]n|stup[1!]d)",
    ),
    Pattern("shouting", r"\b[A-Z]{2,} [A-Z]{2,} [A-Z]{2,}!"),
    Lexicon(
        "courtesy",
        "appreciate grateful kindly please regards sincerely thank thanks".split(),
        toxic=False,
    ),
    Pattern("citation", r"\bet al\.|\bdoi:|\[\d+\]", toxic=False),
)


def mine_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Mine lexicons of terms that predict toxicity from labelled examples in any language.

    Terms form up to three nested precision tiers, down to a precision of 50%. Each tier yields three lexicons,
    requiring at least one match, at least two, or at least two that make up 1% or more of the words.
    """
    candidates = select_discriminative_terms(examples, MAX_MINED_TERMS).filter(
        pc.field("evidence") >= _MIN_EVIDENCE
    )
    tiers = {}
    for name, min_precision in _PRECISION_THRESHOLDS.items():
        tiers.setdefault(
            tuple(
                candidates.filter(pc.field("precision") >= min_precision)[
                    "term"
                ].to_pylist()
            ),
            name,
        )
    return [
        Lexicon(f"{name}_{variant}", terms, *thresholds)
        for terms, name in tiers.items()
        for variant, thresholds in {
            "once": (1, 0.0),
            "repeated": (2, 0.0),
            "dense": (2, 0.01),
        }.items()
        if terms
    ]


def apply_labeling_functions(
    voters: Sequence[LabelingFunction], bags: BagOfWords
) -> np.ndarray:
    """Return a boolean matrix of shape (texts, voters), with True for a vote and False for an abstention."""
    terms = sorted(
        {term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms}
    )
    term_idx = bags.places(terms)
    candidate_idx = np.flatnonzero((term_idx >= 0).any(axis=0)[bags.word])

    def compute_votes(voter: LabelingFunction) -> np.ndarray:
        if isinstance(voter, Pattern):
            return to_numpy(pc.match_substring_regex(bags.texts, voter.expression))
        lexicon_terms = frozenset(voter.terms)
        is_match = np.array([*(term in lexicon_terms for term in terms), False])[
            term_idx[:, bags.word[candidate_idx]]
        ].any(axis=0)
        match_counts = np.bincount(
            bags.text[candidate_idx],
            bags.times[candidate_idx] * is_match,
            len(bags.lengths),
        )
        return match_counts >= np.maximum(
            voter.least_words, voter.least_share * bags.lengths
        )

    return (
        np.array(list(map(compute_votes, voters)), bool)
        .reshape(len(voters), len(bags.lengths))
        .T
    )
