"""Helpers for generating synthetic text and small corpus tables."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, write_parquet_file

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
SYLLABLES = {
    "xx": "ka ki ku ra ri ru ta te to na no mi".split(),
    "yy": "sch ber ung ein lich ü ge st ach en".split(),
    "zz": "да ни ко ло ве ст пр ом".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "123 456",
    "!?",
    "a",
    "é́ İΣΑΣ 😀 中文\x00\r\nend",
]


def prose(seed: object, n_words: int, language: str = "xx") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(_rows_to_dicts(table_name, rows), CORPUS_TABLES[table_name])
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a `documents` DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add the space-separated `column_names` and a dotted `a.b` column, all set to 'mine'."""
    return df.withColumns(dict.fromkeys([*column_names.split(), "a.b"], lit("mine")))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet, leaving unspecified tables empty."""
    for table_name, schema in CORPUS_TABLES.items():
        write_parquet_file(
            data_dir / f"{table_name}.parquet",
            _rows_to_dicts(table_name, tables.get(table_name, [])),
            schema,
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a dataset table as a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in CORPUS_TABLES:
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return connection.sql(query).to_arrow_table()


def _rows_to_dicts(table_name: str, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(CORPUS_TABLES[table_name], row, strict=False)) for row in rows]
