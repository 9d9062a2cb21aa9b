"""Tests that compression scores separate high- from low-quality text and are well calibrated."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm.quality import train_quality_model, score_quality
from viewtide.llm.queries import quality_scores


def make_low_quality_text(seed, num_words):
    """Generate synthetic low-quality text: uppercase words separated by dollar signs."""
    return prose(seed, num_words).upper().replace(" ", "$$$ ")


LABELLED_TEXTS = [
    (prose(seed, 150), 1) if seed % 4 else (make_low_quality_text(seed, 150), 0)
    for seed in range(120)
]


def learn(spark, rows):
    docs_df = make_documents_df(spark, [text for text, _ in rows])
    labels_df = table(spark, "labels", enumerate(label for _, label in rows))
    return train_quality_model(
        *(
            with_conflicting_columns(df, "id label place chance")
            for df in (docs_df, labels_df)
        )
    )


def score_texts(spark, model, texts):
    return [
        row[-1]
        for row in collect_sorted_rows(
            score_quality(make_documents_df(spark, texts), model)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return learn(
        spark, [*LABELLED_TEXTS, (None, 1), ("", 0), ("unlabelled", None), ("other", 7)]
    )


def test_score_uses_full_text(spark, model):
    text_with_good_prefix = f"{prose(1, 5000)} {make_low_quality_text(2, 300_000)}"
    good_score, bad_score, mostly_bad_score = score_texts(
        spark,
        model,
        [prose("new", 90), make_low_quality_text("new", 90), text_with_good_prefix],
    )
    assert good_score > 0.9
    assert max(bad_score, mostly_bad_score) < 0.2


def test_preserves_columns_for_edge_case_and_duplicate_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "SCORE advantage label"
    )
    scored_df = score_quality(docs_df.union(docs_df), model)
    assert scored_df.columns[-4:] == ["label", "a.b", "advantage", "score"]
    actual = [row[-2:] for row in collect_sorted_rows(scored_df)]
    assert actual[0::2] == actual[1::2]
    assert actual[0] == actual[2]
    assert actual[0][0] == 0
    assert all(0 <= score <= 1 for _, score in actual)
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 0.5), (LABELLED_TEXTS[1:4], 0.8), ([("same", 0), ("same", 1)] * 3, 0.5)],
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, rows, share):
    assert score_texts(spark, learn(spark, rows), ["text", None]) == pytest.approx(
        [share] * 2
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def score_with_labels(name, labels):
        docs = enumerate(text for text, _ in LABELLED_TEXTS)
        data_dir = write_corpus(
            tmp_path / name, documents=docs, labels=enumerate(labels)
        )
        return collect_sorted_rows(quality_scores(spark, data_dir))

    baseline = score_with_labels("honest", [label for _, label in LABELLED_TEXTS])
    flipped_labels = [
        label ^ row[1] for (_, label), row in zip(LABELLED_TEXTS, baseline, strict=True)
    ]
    assert score_with_labels("flipped", flipped_labels) == baseline


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = collect_rows(quality_scores(spark, sample_dir))
    eval_rows = [
        (true_labels[doc_id], *rest)
        for doc_id, held_out, *rest in scored_rows
        if held_out and doc_id in true_labels
    ]
    labels, scores, predictions = np.array(eval_rows).T
    assert len(scored_rows) == len(read_rows(sample_dir, "documents"))
    assert np.mean(labels == predictions) >= 0.93
    assert abs(scores.mean() - labels.mean()) < 0.06
