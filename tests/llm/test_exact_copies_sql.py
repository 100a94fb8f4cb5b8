"""The exact-copy report against its reference SQL on delivered documents."""

from __future__ import annotations

from pathlib import Path

import duckdb

from tabforge.llm import exact_dedup


def test_exact_copies_equal_the_reference_sql(spark, small_dir):
    sql = Path(exact_dedup.__file__).with_name("exact_copies.sql").read_text()
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    expected = connection.execute(sql)
    names = [column[0] for column in expected.description]
    found = exact_dedup.exact_copies(spark, small_dir).select(names)
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())
