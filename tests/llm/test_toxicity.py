import random

import numpy as np
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, SYLLABLES, prose
from tests.support import to_multiset
from tieout.llm.label_model import LabelModel, VotePatterns
from tieout.llm.toxicity import ToxicityModel, drop_toxic
from tieout.storage.tables import create_small_df

# The toxic text is synthetic: generic insults, plus an invented word family unknown to the labeling functions.
INSULTS = ["idiot", "moron", "loser", "clown", "scum", "vermin"]
SYNTHETIC_TERMS = [f"zorq{syllable}" for syllable in SYLLABLES]


def text_of(number, abuse=()):
    return " ".join(
        [prose(number, 60), *(random.Random(number).sample(abuse, 3) if abuse else [])]
    )


def score_texts(table, model, texts):
    return [
        row[0]
        for row in table("text string", *zip(texts))
        .select(model.score("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, text_of(n, {0: INSULTS, 1: SYNTHETIC_TERMS}.get(n % 12, ())))
        for n in range(1200)
    ]
    labels = [(n, int(n % 12 < 2)) for n in range(500)] + [
        (None, 1),
        (2, None),
        (3, 1),
        (3, 0),
    ]
    documents = create_small_df(spark, [*rows, (None, None), rows[0]], DOCUMENTS_SCHEMA)
    return ToxicityModel.train(
        documents, create_small_df(spark, labels, "doc_id long, toxic int")
    )


def test_label_model_learns_precisions_and_voter_dependency_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.2
    vote_matrix = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], [0.9, 0.8, 0.7, 0.8, 0.5], [0.02] * 4 + [0.1]
    )
    vote_matrix = np.column_stack(
        [vote_matrix, vote_matrix[:, 4] ^ (rng.random(len(y_true)) < 0.03)]
    )
    patterns, counts = np.unique(vote_matrix, axis=0, return_counts=True)
    label_model = LabelModel.fit(
        VotePatterns(patterns, counts, np.full(len(counts), np.nan)), np.ones(6, bool)
    )
    assert label_model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert label_model.prior == pytest.approx(0.2, abs=0.01)
    assert label_model.precisions == pytest.approx(
        [y_true[votes].mean() for votes in vote_matrix.T], abs=0.02
    )
    assert np.mean((label_model.posterior(vote_matrix) >= 0.5) == y_true) > 0.98


def test_classifies_unseen_texts_including_terms_unknown_to_voters(table, model):
    holdout_ids = range(5000, 5040)
    assert (
        min(
            score_texts(
                table,
                model,
                [
                    text_of(n, terms)
                    for n in holdout_ids
                    for terms in (INSULTS, SYNTHETIC_TERMS)
                ],
            )
        )
        >= 0.5
    )
    assert all(
        0 <= score < 0.5
        for score in score_texts(
            table, model, [*map(text_of, holdout_ids), *EDGE_CASE_TEXTS]
        )
    )
    assert model.accuracies()["dullness"] > 0.9


def test_detects_toxicity_at_end_of_long_text(table, model):
    long_text = prose(1, 100_000)
    clean_score, toxic_score = score_texts(
        table, model, [long_text, f"{long_text} {' '.join(INSULTS)}"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_classifier_learns_terms_unknown_to_voters_without_labels(table):
    texts = [
        text_of(n, INSULTS) + " blarg" * (n % 16 == 0) if n % 8 == 0 else text_of(n)
        for n in range(800)
    ]
    model = ToxicityModel.train(
        table(DOCUMENTS_SCHEMA, *enumerate(texts)), max_examples=600
    )
    assert "blarg" in model.classifier.terms or "blar*" in model.classifier.terms
    assert [score >= 0.5 for score in score_texts(table, model, texts)] == [
        n % 8 == 0 for n in range(800)
    ]


def test_drop_toxic_preserves_edge_case_rows_and_extra_columns(table, model):
    clean_rows = [
        (1, None, "mine"),
        (None, "", None),
        (2, text_of(2), "mine"),
        (2, text_of(2), "mine"),
    ]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, score string",
        *clean_rows,
        (3, text_of(3, INSULTS), "mine"),
    )
    assert to_multiset(drop_toxic(documents, model)) == to_multiset(clean_rows)
