"""Test held-out classifier accuracy, and FTRL-Proximal against the paper's formulas. Toxic terms are fictitious."""

import math
import random

import numpy as np
import pytest

from countylens.llm.toxicity import FtrlProximal, TrainingConfig, train_toxicity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_id_text_pairs,
    random_words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_labelled_text(seed):
    """Return (text, label). A quarter are toxic, marked by a keyword or by a word pair that clean texts reverse."""
    words = random_words(20 + seed % 40, seed)
    is_toxic = seed % 4 == 0
    injected = (
        ["Grobnik!"]
        if seed % 8 == 0
        else ["yon", *random_words(1, -seed), "zarp"][:: 1 if is_toxic else -1]
    )
    position = random.Random(seed).randrange(len(words))
    return " ".join(words[:position] + injected + words[position:]), int(is_toxic)


def test_sparse_model_held_out_accuracy(spark):
    corpus = {1000 + i: make_labelled_text(i) for i in range(2400)}
    rows = [(doc_id, text) for doc_id, (text, _) in corpus.items()] + edge_case_rows()
    train_labels = [
        (doc_id, toxic) for doc_id, (_, toxic) in corpus.items() if doc_id < 3000
    ]
    train_labels += [
        train_labels[0],
        (None, 1),
        (900, 0),
        (901, None),
        (906, 0),
        (907, 0),
        (902, 7),
        (99_999, 1),
    ]
    docs_df = documents(spark, rows)
    model = train_toxicity(
        docs_df,
        spark.createDataFrame(train_labels, LABELS_SCHEMA),
        TrainingConfig(max_per_label=1000),
    )
    assert 0 < len(model.weights) < 500

    scored = docs_df.select("doc_id", "text", model.score(spark)).collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for *_, score in scored)
    is_correct = [
        (score >= 0.3) == corpus[doc_id][1]
        for doc_id, _, score in scored
        if (doc_id or 0) >= 3000
    ]
    assert len(is_correct) == 400 and np.mean(is_correct) > 0.98
    assert len({score for _, text, score in scored if not (text or "").strip()}) == 1

    accepted_df = model.accepted(docs_df, 0.3)
    assert accepted_df.columns == docs_df.columns
    assert collect_id_text_pairs(accepted_df) == collect_id_text_pairs(
        [(doc_id, text) for doc_id, text, score in scored if score < 0.3]
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = train_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [score for (score,) in docs_df.select(model.score(spark)).collect()] == [
        0.5
    ] * len(rows)


def test_ftrl_matches_per_coordinate_update_formulas():
    config = TrainingConfig(alpha=0.5, beta=1.0, l1=0.4, l2=0.2)
    rng = np.random.default_rng(0)
    learner = FtrlProximal(12, config)
    z = [0.0] * 12
    n = [0.0] * 12

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i])) / ((1 + n[i] ** 0.5) / 0.5 + 0.2)
        )

    for _ in range(200):
        indices, values = rng.choice(12, 4, replace=False), rng.random(4).astype(
            np.float32
        )
        label = int(0 in indices)
        learner.update(indices, values, label)
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in zip(indices, values))
                )
            )
            - label
        )
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    assert learner.weights(np.arange(12)) == pytest.approx(
        [compute_weight(i) for i in range(12)], abs=1e-4
    )
