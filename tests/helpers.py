"""Shared helpers for the tests: row normalisation and DuckDB views over a table folder."""

import collections
import datetime

import duckdb

TABLES = ["access_lines", "log_files", "request_records", "session_store", "client_labels", "label_history", "request_timings"]


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def lines_df(spark, texts, file_path="a.log"):
    """A line table with one row per text, numbered from 1."""
    data = [(file_path, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "file_path string, line_no bigint, value string")


def exchange_inputs(df):
    """The input column lists of every shuffle exchange in a DataFrame's formatted plan."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    out = []
    sections = text.split("\n\n")
    for sec in sections:
        head = sec.strip().splitlines()[0] if sec.strip() else ""
        if head.endswith(" Exchange") or (head.startswith("(") and head.split(")", 1)[-1].strip() == "Exchange"):
            for line in sec.splitlines():
                if line.startswith("Input"):
                    out.append(line)
    return out
