"""Tests for language identification, with cross-parsing checked against naive substring search."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm import languages
from viewtide.llm.languages import (
    identify_languages,
    train_language_model,
    build_suffix_automaton,
)
from viewtide.llm.queries import document_languages

LABELLED_DOCS = [
    (doc_id, prose(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 6)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "qq"), (91, "12 34", "qq"), (92, "no label", None)]
    return train_language_model(
        with_conflicting_columns(
            table(spark, "documents", LABELLED_DOCS + invalid_rows), "label"
        )
    )


def reference_cross_parse(text: bytes, training_text: bytes) -> tuple[int, int]:
    matched = unseen = 0
    while text:
        length = max(
            size for size in range(len(text) + 1) if text[:size] in training_text
        )
        matched, unseen, text = (
            matched + (length > 0),
            unseen + (length == 0),
            text[length or 1 :],
        )
    return matched, unseen


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_longest_matches(seed):
    rng = Random(seed)
    training_text = bytes(rng.choices(b"abc", k=seed * 15))
    texts = [bytes(rng.choices(b"aaabbbcccd", k=rng.randrange(60))) for _ in range(20)]
    blocks = np.uint8([list(text.ljust(60, b"\0")) for text in texts]).T
    phrase_counts = zip(
        *build_suffix_automaton(training_text).count_phrases(blocks), strict=True
    )
    assert list(phrase_counts) == [
        reference_cross_parse(text, training_text) for text in texts
    ]


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    texts = [prose("new", 10, language).upper() for language in SYLLABLES]
    texts.append(f"{prose(1, 100_000, 'xx')} {prose(2, 400_000, 'yy')}")
    actual = collect_sorted_rows(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert list(model) == list(SYLLABLES)
    assert [row[-2] for row in actual] == [*SYLLABLES, "yy"]
    *monolingual_scores, mixed_score = (row[-1] for row in actual)
    assert (
        0.9
        < mixed_score
        < 0.99
        < min(monolingual_scores)
        <= max(monolingual_scores)
        <= 1
    )


def test_handles_edge_cases_ties_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [None, "", "12 + ½ 😀", "中文"]),
        "Score lang_pred moves",
    )
    result_df = identify_languages(docs_df.union(docs_df), model)
    assert result_df.columns[-4:] == ["moves", "a.b", "lang_pred", "score"]
    predictions = [row[-2:] for row in collect_sorted_rows(result_df)]
    assert predictions[:6] == [("und", 0.0)] * 6
    assert all(language in model and score < 0.5 for language, score in predictions[6:])

    tied_model = {"second": model["xx"], "first": model["xx"]}
    tied_df = identify_languages(make_documents_df(spark, [prose(3, 9)]), tied_model)
    assert collect_rows(tied_df.select("lang_pred", "score")) == [("first", 0.5)]


def test_empty_tables(spark, model):
    assert train_language_model(make_documents_df(spark, [])) == {}
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    assert collect_rows(identify_languages(make_documents_df(spark, ["word"]), {}))[0][
        -2:
    ] == ("und", 0.0)


def test_training_limits_model_size_and_ignores_duplicates_and_row_order(
    spark, model, monkeypatch
):
    duplicated_df = table(
        spark, "documents", LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 500
    ).repartition(5)
    assert train_language_model(duplicated_df) == model
    assert train_language_model(duplicated_df, sample_bytes=300)["xx"].text_bytes < 520
    monkeypatch.setattr(languages, "MODEL_LIMIT_BYTES", 1000)
    with pytest.raises(ValueError, match="too many languages"):
        train_language_model(duplicated_df)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    baseline = collect_sorted_rows(
        document_languages(spark, write_corpus(tmp_path, documents=LABELLED_DOCS))
    )
    mislabelled_docs = [
        (doc_id, text, "qq" if baseline[doc_id][1] else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    assert mislabelled_docs != LABELLED_DOCS
    data_dir = write_corpus(tmp_path / "spoiled", documents=mislabelled_docs)
    assert collect_sorted_rows(document_languages(spark, data_dir)) == baseline


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
