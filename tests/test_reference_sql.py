"""Every batch job that has DuckDB reference SQL returns exactly its rows at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from searchlens.plans import batch, serving
from searchlens.plans.reference_sql import reference_sql
from tests.frames import rows_of, spark_rows

TABLES = ("event_log", "legacy_event_lines", "shopper_profiles", "ranker_releases")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# sf0.01 is the regular sample; odd holds NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_equals_reference_sql(spark, data_root, name, sample):
    folder = f"{data_root}/{sample}"
    job = getattr(batch, name, None) or getattr(serving, name)
    df = job(spark, folder)
    cols = df.columns
    sql = reference_sql()[name]
    expected = duck(folder).execute(f'SELECT {", ".join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})').fetchall()
    got = spark_rows(df)
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
