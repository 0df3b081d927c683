"""Each job that has SQL beside it equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from classwatch.plans import batch
from tests.frames import assert_same_rows

SQL_DIR = Path(batch.__file__).resolve().parent / "sql"
TABLES = [
    "sample_messages", "label_messages", "wine_records", "matrix_messages",
    "rollup_messages", "batch_ledger", "model_coefficients",
]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    # a zone far from UTC shows the SQL does not depend on the session zone
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    expected = _duck(tables_dir, (SQL_DIR / f"{name}.sql").read_text())
    got = getattr(batch, name)(spark, tables_dir).toPandas()
    assert_same_rows(got, expected)
