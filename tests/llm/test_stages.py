"""Tests that an interrupted run resumes and never reuses checkpoints from different input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, trim

from tests.llm.support import write_corpus
from tests.support import collect_rows
from viewtide.llm.stages import run_stages, build_stage_report


def test_reruns_only_incomplete_stages(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path / "data", documents=[(1, " a "), (2, None), (3, "bc")]
    )
    work_dir, calls = str(tmp_path / "work"), []

    def drop_null_text(spark, docs_df, data_dir):
        calls.append("filter")
        return docs_df.dropna(subset="text")

    def trim_text(spark, docs_df, data_dir):
        calls.append("trim")
        return docs_df.withColumn("text", trim("text"))

    def fail_on_write(spark, docs_df, data_dir):
        return docs_df.withColumn("text", raise_error("stopped").cast("string"))

    stages = [("filter", drop_null_text), ("trim", trim_text)]
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(spark, [stages[0], ("trim", fail_on_write)], data_dir, work_dir)
    run_stages(spark, stages, data_dir, work_dir)
    report_df = build_stage_report(run_stages(spark, stages, data_dir, work_dir))
    assert calls == ["filter", "trim"]
    assert collect_rows(report_df) == [
        (0, "documents", 3, 5),
        (1, "filter", 2, 5),
        (2, "trim", 2, 3),
    ]

    assert run_stages(spark, stages[1:], data_dir, work_dir)["trim"].count() == 3
    empty_outputs = run_stages(
        spark, stages, write_corpus(tmp_path / "empty"), work_dir
    )
    assert [row[2:] for row in collect_rows(build_stage_report(empty_outputs))] == [
        (0, 0)
    ] * 3
