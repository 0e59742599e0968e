"""Tables kept as numbered, committed folders under one root.

Each write goes to a fresh folder ``<root>/v=<number>-<attempt>`` and becomes visible only
when a ``_COMMITTED`` marker is created after all its parts are written. Readers take the
committed folder with the highest number, so a job that stops mid-write leaves the table
as it was; a retry writes a new attempt folder next to the abandoned one and never has
to delete anything. Old versions stay for audit and time travel; removing them is left
to the storage's retention policy.

Numbers are either consecutive (``new_version``) or chosen by the caller, such as a
streaming micro-batch id, which makes a replayed batch land on the same number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"
PREFIX = "v="
WIDTH = 20


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    p = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, folder, committed)`` for every version folder, by number."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(PREFIX)):
            continue
        number = name[len(PREFIX):].split("-", 1)[0]
        if not number.isdigit():
            continue
        committed = fs.exists(_jvm(spark).org.apache.hadoop.fs.Path(status.getPath(), MARKER))
        out.append((int(number), f"{root.rstrip('/')}/{name}", committed))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str, below: int | None = None) -> list[tuple[int, str]]:
    """Committed ``(number, folder)`` pairs, one per number, optionally only numbers below ``below``."""
    seen: dict[int, str] = {}
    for number, path, ok in versions(spark, root):
        if ok and (below is None or number < below) and number not in seen:
            seen[number] = path
    return sorted(seen.items())


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Folder of the newest committed version (optionally numbered below ``below``), or None."""
    committed = committed_versions(spark, root, below)
    return committed[-1][1] if committed else None


def is_committed(spark: SparkSession, root: str, number: int) -> bool:
    return any(n == number and ok for n, _, ok in versions(spark, root))


def new_version(spark: SparkSession, root: str, number: int | None = None) -> str:
    """A fresh folder for a version: the given number, or one above every earlier attempt."""
    if number is None:
        existing = versions(spark, root)
        number = existing[-1][0] + 1 if existing else 1
    return f"{root.rstrip('/')}/{PREFIX}{number:0{WIDTH}d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, version_path: str) -> None:
    """Make a fully written version visible to readers."""
    fs, p = _fs(spark, version_path)
    fs.create(_jvm(spark).org.apache.hadoop.fs.Path(p, MARKER), True).close()
