"""Tests for paragraph multiset fingerprints and incremental updates without the original text."""

import struct
from hashlib import shake_128

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from viewtide.llm.fingerprints import (
    FINGERPRINT_DIMENSIONS,
    apply_edits,
    with_fingerprints,
    with_similarity,
)
from viewtide.llm.queries import document_fingerprints


def plain_fingerprint(text):
    paragraphs = filter(None, (text or "").encode().splitlines())
    digests = (
        shake_128(paragraph).digest(2 * FINGERPRINT_DIMENSIONS)
        for paragraph in paragraphs
    )
    vectors = [
        struct.unpack(f"<{FINGERPRINT_DIMENSIONS}h", digest) for digest in digests
    ]
    return "".join(
        f"{sum(vector[dim] for vector in vectors) % 2**32:08x}"
        for dim in range(FINGERPRINT_DIMENSIONS)
    )


def make_numbered_lines(numbers):
    return "\n".join(f"line {number}" for number in numbers)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = [
        "a\nb\nb",
        "b\r\n\na\nb\n",
        "a\nb",
        "x\n" * 200_000,
        make_numbered_lines(range(9000)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "Fingerprint next"
    )
    result_df = with_fingerprints(docs_df.union(docs_df))
    actual = [row[-1] for row in collect_sorted_rows(result_df)]
    assert result_df.columns[-3:] == ["next", "a.b", "fingerprint"]
    assert actual[0::2] == actual[1::2] == [plain_fingerprint(text) for text in texts]
    assert actual[0] == actual[2] != actual[4]


def test_incremental_edits_match_recomputed_fingerprint(spark):
    rows = [
        (0, plain_fingerprint("a\nb\nb\nc"), "d\ne", "b\nc"),
        (1, plain_fingerprint("a"), None, "a"),
        (2, None, "new", None),
    ]
    edits_df = spark.createDataFrame(rows, ["no", "fingerprint", "inserted", "deleted"])
    actual = [row[-1] for row in collect_sorted_rows(apply_edits(edits_df))]
    assert actual == [plain_fingerprint(text) for text in ("a\nb\nd\ne", "", "new")]


def test_similarity_estimates_paragraph_overlap(spark):
    baseline = plain_fingerprint(make_numbered_lines(range(100)))
    rows = [
        (
            shift,
            baseline,
            plain_fingerprint(make_numbered_lines(range(shift, shift + 100))),
        )
        for shift in (0, 30)
    ]
    rows += [
        (100, baseline, plain_fingerprint("other")),
        (101, baseline, None),
        (102, None, None),
    ]
    pairs_df = spark.createDataFrame(rows, ["no", "first", "second"])
    actual = [
        row[-1]
        for row in collect_sorted_rows(with_similarity(pairs_df, "first", "second"))
    ]
    assert actual == [1, pytest.approx(0.7, abs=0.15), pytest.approx(0, abs=0.25), 0, 1]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_query_fingerprints_every_document(spark, tmp_path, texts):
    result_df = document_fingerprints(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert collect_sorted_rows(result_df) == list(
        enumerate(map(plain_fingerprint, texts))
    )
