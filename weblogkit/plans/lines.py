"""Reports on the landed lines themselves: what was read, what parsed, what was rejected.

All take the raw line table ``(file_path, line_no, value)``; repeated loads of a line are
counted once. Per-file figures are aggregated before any join with the manifest, so the
join only ever sees one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clf import bytes_long, clf_field, clf_timestamp, is_clf, is_eligible_path, status_int, strip_brackets
from ..operators.parse import clf_extract, clf_filter, parse_rejects
from ..sources.landing import LINE_KEY, distinct_lines, drop_undecodable_files, eligible_lines, landed_lines


def log_file_select(access_lines: DataFrame) -> DataFrame:
    """Eligible files: ``file_path`` exactly as stored."""
    return access_lines.select("file_path").where(is_eligible_path("file_path")).distinct()


def log_line_scan(access_lines: DataFrame) -> DataFrame:
    """Every line of every eligible file: ``file_path, line_no, value`` (cleaned)."""
    return landed_lines(access_lines)


def log_union(access_lines: DataFrame) -> DataFrame:
    """All eligible lines as one column of text, equal texts kept apart."""
    return landed_lines(access_lines).select("value")


def log_scan_tolerant(access_lines: DataFrame) -> DataFrame:
    """Eligible lines minus every file with an undecodable byte (U+FFFD anywhere in it)."""
    return drop_undecodable_files(landed_lines(access_lines))


def matching_lines(access_lines: DataFrame) -> DataFrame:
    """Cleaned eligible lines that fit the grammar, unchanged."""
    return clf_filter(landed_lines(access_lines))


def _matching_fields(access_lines: DataFrame, *fields: Column) -> DataFrame:
    """``file_path, line_no`` and fields of matching lines, cut out before repeated loads are removed, so that no
    line text is shuffled."""
    return distinct_lines(clf_filter(landed_lines(access_lines, dedupe=False)).select(*LINE_KEY, *fields))


def extracted_fields(access_lines: DataFrame) -> DataFrame:
    """Matching lines split into ``ip, time_text, method, endpoint, protocol, status_text, bytes_text``."""
    return distinct_lines(clf_extract(landed_lines(access_lines, dedupe=False)))


def numeric_fields(access_lines: DataFrame) -> DataFrame:
    """``file_path, line_no, status, bytes`` of matching lines (NULL bytes on overflow)."""
    v = F.col("value")
    return _matching_fields(
        access_lines, status_int(clf_field(v, "status_text")).alias("status"), bytes_long(clf_field(v, "bytes_text")).alias("bytes")
    )


def bracket_free_time(access_lines: DataFrame) -> DataFrame:
    """``file_path, line_no, time_text``: the time field with its brackets removed."""
    return _matching_fields(access_lines, strip_brackets(clf_field("value", "time_text")).alias("time_text"))


def parsed_times(access_lines: DataFrame) -> DataFrame:
    """``file_path, line_no, time_text, timestamp`` (NULL when no real instant)."""
    text = strip_brackets(clf_field("value", "time_text"))
    return _matching_fields(access_lines, text.alias("time_text"), clf_timestamp(text).alias("timestamp"))


def rejected_lines(access_lines: DataFrame) -> DataFrame:
    """Eligible lines that do not fit the grammar (blank lines included)."""
    return parse_rejects(landed_lines(access_lines))


def quarantine_rejects(access_lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected lines as Parquet at ``path``, a folder that must not exist yet, and return the table."""
    rejected_lines(access_lines).write.parquet(path)
    return access_lines.sparkSession.read.parquet(path)


def _line_flags(access_lines: DataFrame) -> DataFrame:
    """Per distinct eligible line: ``file_path``, ``parsed`` and, among parsed lines, NULL time
    or size, as 0/1.

    The flags are computed before repeated lines are removed -- copies are identical, so
    they get identical flags -- so the deduplicating shuffle carries a few narrow columns
    instead of the line text.
    """
    v = F.col("value")
    m = is_clf(v)
    ts_null = clf_timestamp(clf_field(v, "time_text")).isNull()
    bytes_null = bytes_long(clf_field(v, "bytes_text")).isNull()
    flags = landed_lines(access_lines, dedupe=False).select(
        *LINE_KEY,
        m.cast("long").alias("parsed"),
        (m & ts_null).cast("long").alias("null_ts"),
        (m & bytes_null).cast("long").alias("null_bytes"),
    )
    return distinct_lines(flags)


def parse_quality_by_file(access_lines: DataFrame) -> DataFrame:
    """Per eligible file: lines, parsed, rejected, and parsed lines with NULL time or size."""
    return (
        _line_flags(access_lines)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("parsed").alias("parsed"),
            F.sum("null_ts").alias("null_timestamps"),
            F.sum("null_bytes").alias("null_bytes"),
        )
        .select(
            "file_path", "lines", "parsed", (F.col("lines") - F.col("parsed")).alias("rejected"),
            "null_timestamps", "null_bytes",
        )
    )


def log_file_stats(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per eligible file with lines: ``file_name, byte_size`` (from the manifest), ``line_count``."""
    keys = eligible_lines(access_lines.select(*LINE_KEY)).dropDuplicates(LINE_KEY)
    counts = keys.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    manifest = log_files.select("file_path", "byte_size")
    return counts.join(manifest, "file_path", "left").select(
        F.col("file_path").alias("file_name"), "byte_size", "line_count"
    )


def file_manifest_reconcile(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every file in the lines or the manifest: listed, eligible, line count and byte sums.

    ``line_bytes`` adds the UTF-8 length of each stored line plus its line feed, so for a
    file whose manifest and lines agree it equals ``byte_size``.
    """
    sized = access_lines.select(*LINE_KEY, (F.octet_length("value") + 1).alias("_bytes"))
    per_file = (
        distinct_lines(sized)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("_bytes").alias("line_bytes"))
    )
    manifest = log_files.select("file_path", "byte_size", F.lit(True).alias("_listed"))
    return per_file.join(manifest, "file_path", "full").select(
        "file_path",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        is_eligible_path("file_path").alias("eligible"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        "byte_size",
        F.coalesce(F.col("line_bytes"), F.lit(0)).cast("long").alias("line_bytes"),
    )


def repeated_line_report(access_lines: DataFrame) -> DataFrame:
    """Texts (as stored) found on two or more lines of any file: occurrences and files.

    Counting distinct files per text is a two-level aggregate (text, file) then text, so a
    text repeated everywhere -- the empty line -- is spread over many tasks.
    """
    lines = distinct_lines(access_lines.select("file_path", "line_no", "value"))
    per_file = lines.groupBy("value", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("value")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def server_traffic(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per server of the manifest (NULL for unlisted files): files, lines, parsed, rejected."""
    per_file = (
        _line_flags(access_lines)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("parsed").alias("parsed"))
    )
    manifest = log_files.select("file_path", "server")
    return (
        per_file.join(manifest, "file_path", "left")
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("parsed").alias("parsed"),
        )
        .select("server", "files", "lines", "parsed", (F.col("lines") - F.col("parsed")).alias("rejected"))
    )


def input_status(access_lines: DataFrame) -> DataFrame:
    """One row: ``status`` ('ok', 'no_lines' or 'bad_format'), ``lines``, ``parsed``."""
    counts = _line_flags(access_lines).agg(F.count(F.lit(1)).alias("lines"), F.sum("parsed").alias("parsed"))
    return _status(counts)


def _status(counts: DataFrame) -> DataFrame:
    parsed = F.coalesce(F.col("parsed"), F.lit(0)).cast("long")
    status = F.when(F.col("lines") == 0, "no_lines").when(parsed == 0, "bad_format").otherwise("ok")
    return counts.select(status.alias("status"), "lines", parsed.alias("parsed"))


def status_of_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``input_status`` of lines that are already selected, cleaned and distinct."""
    return _status(lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_clf(column)).alias("parsed")))


__all__ = [
    "bracket_free_time",
    "eligible_lines",
    "extracted_fields",
    "file_manifest_reconcile",
    "input_status",
    "log_file_select",
    "log_file_stats",
    "log_line_scan",
    "log_scan_tolerant",
    "log_union",
    "matching_lines",
    "numeric_fields",
    "parse_quality_by_file",
    "parsed_times",
    "quarantine_rejects",
    "rejected_lines",
    "repeated_line_report",
    "server_traffic",
    "status_of_lines",
]
