"""Test toxicity and quality scores against held-out labels and reference scorers. Abuse and junk text are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fallreach.llm import queries
from fallreach.llm.quality import fit_quality, filter_by_quality_score, score_quality
from fallreach.llm.terms import BagOfWords
from fallreach.llm.text_statistics import STATISTICS, text_statistics
from fallreach.llm.toxicity import fit_toxicity, score_toxicity
from fallreach.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    Lexicon,
    apply_labeling_functions,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    random_prose,
    table,
)
from tests.llm.scores import reference_quality, reference_toxicity
from tests.support.rows import mean

LABELS_SCHEMA = "doc_id long, label int"
KNOWN_ABUSE = [
    "idiot",
    "moron",
    "stupid",
    "pathetic",
    "scum",
    "trash",
    "bastard",
    "shut up",
]
FOREIGN_ABUSE = [f"grox{suffix}" for suffix in "a en ik ulu esh ot ami ur".split()]


def insert_abuse(rng, text, abusive_terms):
    tokens = text.split(" ")
    for _ in range(3 + len(tokens) // 50):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(abusive_terms))
    return " ".join(tokens)


def make_junk_text(rng, text):
    numbers = " ".join(map(str, range(len(text))))
    return rng.choice(
        [text.upper(), text.replace(" ", " ## "), "buy now " * 40, numbers]
    )


def make_labelled_rows(num_docs):
    """Yield documents with their ground-truth quality and toxicity labels."""
    rng = random.Random(8)
    for doc_id in range(num_docs):
        text = random_prose(rng, rng.randint(20, 250))
        is_good = rng.random() < 0.7
        is_toxic = rng.random() < 0.25
        text = text if is_good else make_junk_text(rng, text)
        abusive_text = insert_abuse(rng, text, rng.choice([KNOWN_ABUSE, FOREIGN_ABUSE]))
        yield doc_id, abusive_text if is_toxic else text, int(is_good), int(is_toxic)


@pytest.mark.parametrize(
    ("job", "name", "fold", "folds"),
    [(queries.score_toxicity, "toxic", 0, 5), (queries.score_quality, "quality", 1, 3)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, job, name, fold, folds
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold

    rows, results = list(make_labelled_rows(700)), []
    doc_rows = [row[:2] for row in rows] + EDGE_CASE_ROWS
    true_labels = {
        doc_id: is_good if name == "quality" else is_toxic
        for doc_id, _, is_good, is_toxic in rows
    }
    for flipped in (0, 1):
        labels = [
            (doc_id, label ^ (flipped and is_held_out(doc_id)))
            for doc_id, label in true_labels.items()
            if doc_id < 450
        ]
        labels += [labels[0], (None, 1), (460, None), (461, 0), (461, 1), (5000, 1)]
        documents(spark, doc_rows).write.parquet(
            f"{tmp_path}/{flipped}/documents.parquet"
        )
        documents(spark, labels, f"doc_id long, {name} int").write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        results.append(job(spark, f"{tmp_path}/{flipped}").collect())
    assert_rows_equal(*results)
    assert_rows_equal(
        (row[:2] for row in results[0]),
        ((doc_id, is_held_out(doc_id)) for doc_id, _ in doc_rows),
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in results[0]
    )
    assert (
        len({row.score for row in results[0] if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    assert (
        mean(
            row.predicted == true_labels[row.doc_id]
            for row in results[0]
            if row.held_out and row.doc_id in true_labels
        )
        > 0.97
    )


def test_weak_supervision_learns_out_of_lexicon_word(spark):
    rng = random.Random(9)
    texts = [random_prose(rng, 100) for _ in range(900)]
    rows = [
        (n, text if n % 4 else insert_abuse(rng, text, [*KNOWN_ABUSE, "numpty"]))
        for n, text in enumerate(texts)
    ]
    model = fit_toxicity(documents(spark, rows))
    assert model.voter_accuracies()["name_calling"] > 0.95
    assert model.weights["numpty"] > min(
        model.weights[word] for word in KNOWN_ABUSE[:-1]
    )

    long_text = random_prose(rng, 400_000)
    harmless = [texts[0], "Take out the trash.", long_text]
    abusive = [
        "You numpty, you utter numpty, you trash!",
        long_text + " stupid idiot scum" * 4000,
    ]
    abusive += [
        f"{long_text[:100_000]} {rows[0][1]} {long_text[:end]}" for end in (0, 100_000)
    ] + [f"{rows[4][1]} {long_text}"]
    scores = (
        score_toxicity(documents(spark, enumerate(harmless + abusive)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scores] == [False] * len(harmless) + [
        True
    ] * len(abusive)

    samples = [text for _, text in rows[:30] + EDGE_CASE_ROWS] + abusive[2:4]
    scores = (
        score_toxicity(documents(spark, enumerate(samples)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [reference_toxicity(model, text or "") for text in samples]
    )


def test_labeling_functions_vote_on_matching_texts():
    labeling_functions = [
        *ENGLISH_LABELING_FUNCTIONS,
        Lexicon("dense", ["grox*"], least_words=2, least_share=0.4),
    ]
    cases = {
        "You're such a “MORON”—shut up.": {
            "name_calling",
            "personal_attack",
            "dismissal",
        },
        "The foolproof scumble, thanks [3].": {"courtesy", "citation"},
        "groxa and groxen": {"dense"},
        "groxa and groxen and so on": set(),
        "": set(),
    }
    votes = apply_labeling_functions(labeling_functions, BagOfWords(pa.array(cases)))
    assert [
        {lf.name for lf, vote in zip(labeling_functions, row) if vote} for row in votes
    ] == list(cases.values())
    with pytest.raises(ValueError, match="stem"):
        Lexicon("short", ["ab*"])


def test_text_statistics_match_hand_computed_values(spark):
    df = documents(spark, [(1, "Éa éa éa 42!\n\n ## \n##"), (2, "")])
    stats, empty_stats = (
        row[0].asDict() for row in df.select(text_statistics(col("text"))).collect()
    )
    counts = [13, 6, 3, 13 / 6, 2]
    char_ratios = [6 / 13, 1 / 6, 2 / 13, 1 / 13, 4 / 13]
    word_ratios = [1, 3 / 6, 2 / 6, 4 / 6, 2 / 6, 2 / 5, 0]
    assert stats == pytest.approx(
        dict(
            zip(
                STATISTICS,
                [*counts, *char_ratios, *word_ratios, 1 / 3, 1 / 3],
                strict=True,
            )
        )
    )
    assert set(empty_stats.values()) == {0}


def test_quality_filter_preserves_columns_and_does_not_truncate_long_documents(spark):
    rows = list(make_labelled_rows(500))
    rng = random.Random(10)
    model = fit_quality(
        documents(spark, [row[:2] for row in rows]),
        table(spark, [row[::2] for row in rows], LABELS_SCHEMA),
    )
    long_text = random_prose(rng, 50_000)
    df = documents(
        spark,
        [
            (0, random_prose(rng, 90)),
            (1, long_text),
            (2, long_text + " ## $$" * 500_000),
        ],
    )
    assert_rows_equal(
        filter_by_quality_score(df, model).collect(), df.filter("doc_id < 2").collect()
    )

    texts = [row[1] for row in rows[:60] + EDGE_CASE_ROWS] + [long_text]
    scores = (
        score_quality(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [reference_quality(model, text or "") for text in texts]
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_empty_or_single_class_training_data_gives_constant_score(spark, fit, score):
    empty_df = documents(spark, [])
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    empty_model = fit(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score(empty_df, empty_model).collect() == []
    assert {row.score for row in score(edge_case_df, empty_model).collect()} == {0.5}
    (constant,) = {
        row.score
        for row in score(
            edge_case_df,
            fit(edge_case_df, table(spark, [(9001, 0), (9004, 0)], LABELS_SCHEMA)),
        ).collect()
    }
    assert constant < 0.5
