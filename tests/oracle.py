"""Run a plain-SQL statement with DuckDB over a data folder and compare with a Spark result."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

PROJECT_TABLES = [
    "extract_lines", "record_layout", "edi_client", "import_batch", "claim", "provider_registry",
    "provider", "bill", "bill_line", "bill_note", "bill_ext",
]


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, columns_only=None):
    cols, expected = run_sql(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = normalize(tuple(r) for r in spark_df.collect())
    exp = normalize(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; only in spark: {sorted(gs - es, key=str)[:5]}; "
            f"only in sql: {sorted(es - gs, key=str)[:5]}"
        )
