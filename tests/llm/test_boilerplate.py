"""Tests for boilerplate removal based on each line's per-host document frequency."""

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, collect_rows, collect_sorted_rows
from viewtide.llm.boilerplate import drop_boilerplate_lines
from viewtide.llm.plain_sql import DOCUMENTS_WITHOUT_BOILERPLATE_SQL
from viewtide.llm.queries import documents_without_boilerplate
from viewtide.sources import storage


def assert_matches_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, DOCUMENTS_WITHOUT_BOILERPLATE_SQL)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(documents_without_boilerplate(spark, data_dir), expected)


def test_line_frequency_is_per_host_and_counts_each_page_once(spark, capsys):
    cases = [
        ("a", "menu\none\n\nhalf\nmenu", "one\n\nhalf", 2),
        ("a", " menu\r\n\nhalf", "\nhalf", 1),
        ("a", "menu", "", 1),
        ("a", "echo\n\necho\necho", "echo\n\necho\necho", 0),
        ("b", "menu", "menu", 0),
        *[("c", None, None, 0)] * 2,
        *[(None, "menu", "menu", 0)] * 2,
    ]
    rows = [(doc_id, text, None, host) for doc_id, (host, text, *_) in enumerate(cases)]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "host keys site unwanted kept N_Dropped"
    )
    cleaned_df = drop_boilerplate_lines(docs_df, max_ratio=0.5, min_pages=2)

    actual = collect_sorted_rows(cleaned_df.select("doc_id", "text", "n_dropped"))
    assert [row[1:] for row in actual] == [row[2:] for row in cases]
    assert_same_table(
        cleaned_df.drop("text", "n_dropped"), docs_df.drop("text", "n_dropped")
    )
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "InArrow", "InPandas", "Window"))


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_edge_cases_and_duplicates_match_sql_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "fits_broadcast", lambda *_: False)
    long_text = "\n".join(f"line {i}\na" for i in range(100_000))
    rows = [
        (doc_id, text, None, "site")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS * 5, long_text])
    ]
    assert_matches_sql(spark, write_corpus(tmp_path, documents=rows))


def test_removes_boilerplate_from_long_pages(spark):
    boilerplate = "".join(f"line {i}\n" for i in range(65_536))
    docs_df = table(
        spark, "documents", [(i, f"{boilerplate}own {i}", None, "a") for i in range(5)]
    )
    actual = collect_sorted_rows(
        drop_boilerplate_lines(docs_df).select("text", "n_dropped")
    )
    assert actual == [(f"own {i}", 65_536) for i in range(5)]


def test_duplicate_counting_modes_and_empty_input(spark):
    for count in (0, 5):
        docs_df = table(spark, "documents", [(1, "same", None, "a")] * count)
        assert (
            collect_rows(drop_boilerplate_lines(docs_df))
            == [(1, "", None, "a", None, 1)] * count
        )
        counted_once_df = drop_boilerplate_lines(docs_df, copies_count_once=True)
        assert (
            collect_rows(counted_once_df) == [(1, "same", None, "a", None, 0)] * count
        )
