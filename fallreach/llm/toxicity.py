"""Score documents for toxicity using weak supervision.

1. Labeling functions (lexicons and patterns) vote on every document. Any manual labels add mined lexicons.
2. A label model uses the votes across the whole corpus to estimate each labeling function's accuracy and
   to detect correlated functions.
3. A linear classifier over words and stems is trained on the label model's posterior labels. It can
   generalise to words that no labeling function covers, and only the classifier is used for scoring.
4. It weights words by relative frequency, so surrounding clean text would dilute an abusive passage. Its weights
   are therefore also summed over passages throughout the text, and the most toxic one can determine the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fallreach.llm.arrays import Columns, map_texts, offsets, run_ids, to_numpy
from fallreach.llm.columns import doc_id, whole_text
from fallreach.llm.label_model import LabelModel
from fallreach.llm.lasso import fit_lasso, sigmoid
from fallreach.llm.sampling import MAX_EXAMPLES, clean_labels, sample_training_examples
from fallreach.llm.terms import BagOfWords, select_discriminative_terms
from fallreach.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    mine_lexicons,
)
from fallreach.operators.skew import join_salted
from fallreach.session import checkpoint

MAX_TERMS = 1000
PASSAGE_WORDS = 64

# Votes are packed into a signed 64-bit bitmask.
MAX_LABELING_FUNCTIONS = 63

# The label model takes one count per observed combination of votes and label. With up to 20
# labeling functions, no corpus can exceed this limit.
MAX_VOTE_COMBINATIONS = 3 << 20

# Weights are quantized to multiples of this step so that their sum is order-independent.
_WEIGHT_STEP = 2.0**-30


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's `intercept` and per-term `weights`, with the `voters` and `label_model` used to train it.

    A passage's log-odds are `passage_intercept` plus `passage_slope` times the summed weights of its words.
    """

    intercept: float
    weights: dict[str, float]
    passage_intercept: float
    passage_slope: float
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        return {
            voter.name: float(accuracy)
            for voter, accuracy in zip(self.voters, self.label_model.accuracies())
        }

    def voter_correlations(self) -> dict[tuple[str, str], float]:
        """Return the correlation for each pair of labeling functions detected as dependent."""
        correlations = self.label_model.correlations()
        names = [voter.name for voter in self.voters]
        return {
            (names[i], names[j]): float(correlations[i, j])
            for i, j in self.label_model.dependencies()
        }


def _compute_vote_bitmasks(
    voters: Sequence[LabelingFunction], batch: pa.RecordBatch
) -> Columns:
    bitmasks = apply_labeling_functions(voters, BagOfWords(batch["text"])) @ (
        1 << np.arange(len(voters))
    )
    return {"doc_id": batch["doc_id"], "votes": bitmasks}


def _fit_label_model(
    documents: DataFrame, labels: DataFrame, voters: Sequence[LabelingFunction]
) -> LabelModel:
    texts = documents.select(doc_id(), whole_text())
    doc_votes = checkpoint(
        map_texts(
            texts, partial(_compute_vote_bitmasks, voters), "doc_id long, votes long"
        )
    )
    vote_counts = (
        join_salted(doc_votes, clean_labels(labels), ["doc_id"], "left")
        .groupBy("votes", "label")
        .count()
    )
    sorted_counts = (
        vote_counts.limit(MAX_VOTE_COMBINATIONS + 1)
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    if len(sorted_counts) > MAX_VOTE_COMBINATIONS:
        raise ValueError("the voters disagree in too many ways; merge some of them")
    bitmasks, known_labels, counts = (
        column.to_numpy() for column in sorted_counts.columns
    )
    votes = bitmasks[:, None] >> np.arange(len(voters)) & 1 == 1
    return LabelModel.fit(
        votes, counts, known_labels, np.array([voter.toxic for voter in voters], bool)
    )


def _posterior_labels(
    voters: Sequence[LabelingFunction], model: LabelModel, batch: pa.RecordBatch
) -> Columns:
    known_labels = to_numpy(batch["label"])
    posterior = model.posterior(
        apply_labeling_functions(voters, BagOfWords(batch["text"]))
    )
    # Rounding makes sums of these labels exact, and therefore independent of partitioning.
    label = np.where(
        np.isnan(known_labels), np.round(posterior * 256) / 256, known_labels
    )
    return {"doc_id": batch["doc_id"], "text": batch["text"], "label": label}


def _extract_features(terms: Sequence[str], batch: pa.RecordBatch) -> Columns:
    bags = BagOfWords(batch["text"])
    text_idx, term_idx, values = bags.per_term(bags.places(terms), bags.prominence())
    to_list_array = partial(
        pa.LargeListArray.from_arrays,
        offsets(np.bincount(text_idx, minlength=len(batch))),
    )
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "terms": to_list_array(term_idx),
        "values": to_list_array(values),
    }


def _fit_classifier(
    examples: DataFrame, most_terms: int
) -> tuple[float, dict[str, float]]:
    terms = select_discriminative_terms(examples, most_terms)["term"].to_pylist()
    schema = "doc_id long, label double, terms array<int>, values array<float>"
    table = (
        map_texts(examples, partial(_extract_features, terms), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    term_idx, values = (table[name].combine_chunks() for name in ("terms", "values"))
    features = np.zeros((len(table), len(terms)), np.float32, order="F")
    features[
        run_ids(to_numpy(term_idx.value_lengths())), to_numpy(term_idx.flatten())
    ] = to_numpy(values.flatten())
    intercept, weights = fit_lasso(features, table["label"].to_numpy())
    return intercept, {
        term: float(weight) for term, weight in zip(terms, weights) if weight
    }


def _sum_term_weights(
    weights: dict[str, float], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the weights over each text and over its most toxic passage. Passages clip negative word weights to 0."""
    bags = BagOfWords(texts)
    scaled_weights = (
        np.array([*weights.values(), 0.0])[bags.places(list(weights))].sum(axis=0)
        / _WEIGHT_STEP
    )
    doc_totals = np.bincount(
        bags.text, np.rint(scaled_weights[bags.word] * bags.prominence()), len(texts)
    )
    return (
        doc_totals * _WEIGHT_STEP,
        bags.heaviest_passages(scaled_weights.clip(0), PASSAGE_WORDS) * _WEIGHT_STEP,
    )


def _score_worst_passages(weights: dict[str, float], batch: pa.RecordBatch) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "worst": _sum_term_weights(weights, batch["text"])[1],
    }


def _fit_passage_model(
    examples: DataFrame, weights: dict[str, float]
) -> tuple[float, float]:
    """Fit a logistic model on each text's maximum passage score. Long clean texts calibrate for chance high scores."""
    passage_scores = map_texts(
        examples,
        partial(_score_worst_passages, weights),
        "doc_id long, label double, worst double",
    )
    table = passage_scores.toArrow().sort_by("doc_id")
    intercept, (slope,) = fit_lasso(
        table["worst"].to_numpy()[:, None], table["label"].to_numpy()
    )
    return intercept, float(slope)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabelingFunction] = ENGLISH_LABELING_FUNCTIONS,
    most_examples: int = MAX_EXAMPLES,
    most_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model from `voters` and optional `labels` with `doc_id` and `label` (1 if toxic, else 0).

    The label model uses the votes on all documents and treats the provided labels as ground truth.
    Lexicons are mined from at most `most_examples` labelled documents. The classifier has the same sample limit,
    also uses unlabelled documents, and selects features from the `most_terms` most discriminative terms.

    Null labels, conflicting labels and labels with no matching document are ignored; duplicates count once.
    If no feature separates the classes, every text gets the same score, which is 0.5 for empty training data.
    """
    if labels is None:
        labels = documents.select(doc_id(), lit(0).alias("label")).limit(0)
    voters = (
        *voters,
        *mine_lexicons(
            checkpoint(sample_training_examples(documents, labels, most_examples))
        ),
    )
    if len(voters) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there are {len(voters)} voters with the mined ones; merge them into {MAX_LABELING_FUNCTIONS} at most"
        )
    label_model = _fit_label_model(documents, labels, voters)
    sample = sample_training_examples(documents, labels, most_examples, unlabelled=True)
    assign_soft_labels = partial(_posterior_labels, voters, label_model)
    training_examples = checkpoint(
        map_texts(sample, assign_soft_labels, "doc_id long, text string, label double")
    )
    intercept, weights = _fit_classifier(training_examples, most_terms)
    return ToxicityModel(
        intercept,
        weights,
        *_fit_passage_model(training_examples, weights),
        voters,
        label_model,
    )


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    doc_scores, passage_scores = _sum_term_weights(model.weights, batch["text"])
    log_odds = np.maximum(
        model.intercept + doc_scores,
        model.passage_intercept + model.passage_slope * passage_scores,
    )
    return {"doc_id": batch["doc_id"], "score": sigmoid(log_odds)}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id` and toxicity probability (`score`), in one pass without a shuffle.

    The score is the maximum of the full, untruncated text's score and its most toxic passage's score. It depends
    only on the text, so identical texts score the same. Null or empty texts score like texts with no model terms.
    Duplicate rows and null ids are scored normally. Empty input produces no rows.
    """
    return map_texts(
        documents.select(doc_id(), whole_text()),
        partial(_score_batch, model),
        "doc_id long, score double",
    )
