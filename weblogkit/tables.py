"""Loading the landing tables from a folder of Parquet files.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``access_lines`` -- raw lines of landed log files (``file_path, line_no, value``)
* ``log_files`` -- the landing manifest (``file_path, server, landed_at, byte_size``)
* ``request_records`` -- typed requests delivered by the edge tier
* ``session_store`` -- sessions saved by an earlier run
* ``client_labels`` -- clients labelled bot or human
* ``label_history`` -- every version of those labels
* ``request_timings`` -- response times of the edge tier's records
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators.parse import parse_lines
from .sources.landing import LINE_KEY, distinct_lines, landed_lines


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_records")


def session_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_store")


def client_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_labels")


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_history")


def request_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_timings")


def keyed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests of eligible lines, still carrying ``file_path, line_no``.

    Repeated loads of a line are *not* removed here; pass ``dedupe_keys=LINE_KEY`` to a
    shuffling operator (``sessionize``, ``tag_requests``) so it drops them on its own exchange.
    """
    return parse_lines(landed_lines(access_lines(spark, tables_dir), dedupe=False))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests of eligible lines, one per distinct line, with ``file_path, line_no``."""
    return distinct_lines(keyed_requests(spark, tables_dir))


__all__ = [
    "LINE_KEY",
    "access_lines",
    "client_labels",
    "keyed_requests",
    "label_history",
    "log_files",
    "read_table",
    "request_records",
    "request_timings",
    "requests",
    "session_store",
]
