"""Tests that BPE token IDs and decoded text match the `tokenizers` library."""

import json
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm.bpe import SHORT_WORD_BYTES, decode_tokens, encode, encode_texts
from viewtide.llm.queries import TOKENIZER_FILE, document_tokens
from viewtide.llm.vocabulary import Vocabulary

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|>\n<|endof text</w>",
    "It's we'll I'M ''s 3.14½  x\x1c\x85\xa0\N{ZERO WIDTH SPACE}y   ",
    *(
        "a" * length
        for length in (2, 3, 7, SHORT_WORD_BYTES, SHORT_WORD_BYTES + 1, 50_000)
    ),
    prose(1, 9000, "yy").replace(" ", ""),
    prose(2, 300_000),
]


def get_tokenizer_path(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return Vocabulary.read(path), Tokenizer.from_file(str(path))


def get_reference_results(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (enc.ids, tokenizer.decode(enc.ids, skip_special_tokens=False))
        for enc in encodings
    ]


def test_random_unicode_matches_reference(both):
    vocabulary, tokenizer = both
    rng = Random(9)
    unicode_ranges = [
        range(0x80),
        range(0x500),
        range(0x2000, 0x2065),
        range(0x1F600, 0x1F640),
    ]
    texts = [
        "".join(
            chr(rng.choice(rng.choice(unicode_ranges)))
            for _ in range(rng.randrange(30))
        )
        for _ in range(3000)
    ]
    token_ids = encode(pa.array(texts), vocabulary)
    actual = zip(
        token_ids.to_pylist(), vocabulary.decode(token_ids).to_pylist(), strict=True
    )
    assert list(actual) == get_reference_results(tokenizer, texts)


def test_handles_edge_cases_and_duplicates_and_preserves_columns(spark, both):
    vocabulary, tokenizer = both
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TOKENIZER_EDGE_CASES), "Token_Ids decoded words"
    )
    result_df = decode_tokens(
        encode_texts(docs_df.union(docs_df), vocabulary), vocabulary
    )
    assert result_df.columns[-4:] == ["words", "a.b", "token_ids", "decoded"]
    actual = [row[-2:] for row in collect_sorted_rows(result_df)]
    assert (
        actual[0::2]
        == actual[1::2]
        == get_reference_results(tokenizer, TOKENIZER_EDGE_CASES)
    )
    assert encode_texts(make_documents_df(spark, []), vocabulary).count() == 0
    assert encode(pa.array([None, ""]), vocabulary).to_pylist() == [[], []]


def test_decode_skips_null_and_unknown_ids(spark, both):
    vocabulary, tokenizer = both
    rows = [(0, None), (1, []), (2, [300, None, -1, 10**6, 200])]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "no int, token_ids array<int>"), vocabulary
    )
    assert [row[-1] for row in collect_sorted_rows(decoded_df)] == [
        "",
        "",
        tokenizer.decode([300, 200]),
    ]


@pytest.mark.parametrize("stage", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizers(stage):
    config = json.loads(get_tokenizer_path(TOKENIZER_FILE).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="Unsupported"):
        Vocabulary(config | {stage: {"type": "Metaspace"}})


def test_sample_digests_match_reference(spark, sample_dir):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    docs = read_rows(sample_dir, "documents")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))
    reference_results = get_reference_results(tokenizer, [doc["text"] for doc in docs])
    assert set(collect_rows(document_tokens(spark, sample_dir))) == {
        (
            doc["doc_id"],
            len(token_ids),
            hash_text(" ".join(map(str, token_ids))),
            hash_text(decoded),
        )
        for doc, (token_ids, decoded) in zip(docs, reference_results, strict=True)
    }
