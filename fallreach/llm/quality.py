"""Score document quality with a sparse rule ensemble over text statistics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fallreach.llm.columns import doc_id, whole_text
from fallreach.llm.rule_ensemble import RuleEnsemble
from fallreach.llm.sampling import MAX_EXAMPLES, sample_training_examples
from fallreach.llm.text_statistics import STATISTICS, text_statistics

log = logging.getLogger(__name__)


def fit_quality(
    documents: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Fit a rule ensemble on up to `most_examples` documents labelled good (1) or bad (0).

    `labels` has `doc_id` and `label`. Null, conflicting and unmatched labels are ignored, and duplicates
    count once. With a single class or no examples, the model has no rules and always predicts
    the smoothed positive rate, which is 0.5 when there are no examples.
    """
    examples = sample_training_examples(documents, labels, most_examples)
    features = examples.select(
        "doc_id", "label", text_statistics(col("text")).alias("statistics")
    )
    table = (
        features.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    return RuleEnsemble.fit(
        {name: table[name].to_numpy() for name in STATISTICS}, table["label"].to_numpy()
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each document's `doc_id` and `score`, the probability that it is good, in one pass without a shuffle.

    The score depends only on the full, untruncated text, so identical texts get the same score. Null
    text is treated as empty, with all statistics 0. Duplicate rows and null ids are scored
    normally. Empty input returns no rows.
    """
    features = documents.select(
        doc_id(), text_statistics(whole_text()).alias("statistics")
    )
    return features.select(
        "doc_id", model.probability(col("statistics")).alias("score")
    )


def filter_by_quality_score(
    documents: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`, preserving all columns.

    A model with no rules gives a constant score, so this logs a warning and keeps all documents rather than dropping them all.
    """
    if not model.rules:
        log.warning(
            "the quality model has no rules, so all documents stay; it needs labels of both classes"
        )
        return documents
    features = documents.select(
        struct("*").alias("row"), text_statistics(whole_text()).alias("statistics")
    )
    return features.filter(model.probability(col("statistics")) >= min_score).select(
        "row.*"
    )
