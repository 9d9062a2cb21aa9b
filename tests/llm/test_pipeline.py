"""Tests that the corpus pipeline applies every stage and retains clean documents."""

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, main, run
from tests.llm.support import prose, table, with_conflicting_columns, write_corpus
from tests.support import collect_rows, collect_sorted_rows
from viewtide.sources.storage import written

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = [
    (doc_id, prose(doc_id, 200, lang), lang, "site")
    for doc_id, lang in enumerate(["xx", "yy"] * 6)
]
DIRTY_DOCS = [
    (20, None, None, None),
    (21, "", "xx", "site"),
    (22, "12 34", "xx", "site"),
    (23, "λόγος", None, "site"),
    *[(30, CLEAN_DOCS[0][1], "xx", "site")] * 9,
    (31, f"{CLEAN_DOCS[1][1]} more", "yy", None),
    (40, f"{prose('other', 50)} {BENCHMARK_ITEM}", "xx", "site"),
    *[(50, prose("long", 100_000, "yy"), None, None)] * 2,
]
DOCS = [
    (doc_id, f"Subscribe now\n{text}", *rest) for doc_id, text, *rest in CLEAN_DOCS
] + DIRTY_DOCS


def test_each_stage_drops_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    docs_df = table(spark, "documents", DOCS)
    dropped_ids_by_stage = {}
    for name, stage in STAGES:
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        result_df = written(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score digest token_ids id"),
                data_dir,
            )
        )
        dropped_df = docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
        docs_df, dropped_ids_by_stage[name] = result_df, [
            doc_id for (doc_id,) in collect_sorted_rows(dropped_df)
        ]

    assert list(dropped_ids_by_stage.values()) == [
        [20, 21, 22, 23],
        [],
        [*[30] * 9, 31, 50],
        [40],
        [],
    ]
    actual = collect_sorted_rows(docs_df)
    assert [row[:5] for row in actual[:-1]] == [
        (*row, len(row[1])) for row in CLEAN_DOCS
    ]
    assert actual[-1][2] == "yy"
    assert all(
        len(token_ids) == token_count > 0 for *_, token_ids, token_count, _ in actual
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert collect_rows(run(spark, write_corpus(tmp_path))) == []


def test_deduplicates_sample_and_retains_most_documents(
    spark, sample_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "tokens")
    work_dir = str(tmp_path / "work")
    texts = collect_rows(run(spark, sample_dir, work_dir).select("text"))
    assert 850 < len(set(texts)) == len(texts) < 950

    main([sample_dir, output_dir, "--work-dir", work_dir], spark)
    assert sorted(
        collect_rows(spark.read.parquet(output_dir).select("text"))
    ) == sorted(texts)
    assert f"|bpe_encoding|{len(texts)}|" in capsys.readouterr().out.replace(" ", "")
