"""Comparing a Spark result with DuckDB's answer to the reference SQL, as bags of rows.

The Spark result is written to Parquet and DuckDB checks ``EXCEPT ALL`` both ways, so large
results are compared without collecting them into Python. Nulls compare equal, as in a set
operation; column names must match in order.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

from tillsight.sources import SOURCE_TABLES


def _connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df, source_dir: str, sql: str) -> int:
    """Assert that ``df`` and the SQL give the same bag of rows; return the row count."""
    out = os.path.join(tempfile.mkdtemp(prefix="compare-"), "result")
    df.write.parquet(out)
    con = _connect(source_dir)
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{out}/*.parquet')")
    expected_cols = [d[0] for d in con.execute("SELECT * FROM expected LIMIT 0").description]
    assert df.columns == expected_cols, f"columns differ:\n{df.columns}\n{expected_cols}"
    cols = ", ".join(f'"{c}"' for c in expected_cols)
    n_actual = con.execute("SELECT count(*) FROM actual").fetchone()[0]
    n_expected = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    extra = con.execute(f"SELECT {cols} FROM actual EXCEPT ALL SELECT {cols} FROM expected LIMIT 5").fetchall()
    missing = con.execute(f"SELECT {cols} FROM expected EXCEPT ALL SELECT {cols} FROM actual LIMIT 5").fetchall()
    assert not extra and not missing and n_actual == n_expected, (
        f"{n_actual} rows vs {n_expected} expected\nunexpected: {extra}\nmissing: {missing}"
    )
    return n_actual
