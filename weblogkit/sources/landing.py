"""The landing folder of raw log files, as a table of lines or as files on storage.

Two shapes of input are supported:

* a line table ``(file_path, line_no, value)`` such as a bronze ingest of landed files,
  where the same ``(file_path, line_no)`` may appear more than once when a file was
  loaded twice;
* a directory of log files on storage, read with ``spark.read.text``.

Both give the same cleaned lines, so parsing and sessionizing do not care which one
was used.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clf import clean_line, is_eligible_path

LINE_KEY = ["file_path", "line_no"]

# A file whose text holds the Unicode replacement character had bytes that could not be decoded.
REPLACEMENT_CHAR = "�"

# Glob for served-log extensions in any letter case; used on directories.
LOG_GLOB = "*.{[lL][oO][gG],[cC][sS][vV],[tT][xX][tT],[dD][aA][tT][aA]}"


def eligible_lines(lines: DataFrame) -> DataFrame:
    """Lines of eligible files only (top level, not hidden or temporary, log extension)."""
    return lines.where(is_eligible_path("file_path"))


def cleaned(lines: DataFrame, column: str = "value") -> DataFrame:
    """Remove a leading byte-order mark and a trailing carriage return from each line."""
    return lines.withColumn(column, clean_line(column))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``; repeated loads of a line count once.

    Copies are whole duplicates, so any one of them may stand for the line. Spark
    removes them with a partial (map-side) aggregate before the shuffle, so a heavily
    repeated line costs one row per task, not one per copy.
    """
    return lines.dropDuplicates(LINE_KEY)


def landed_lines(access_lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Cleaned lines of eligible files: ``file_path, line_no, value``.

    With ``dedupe=False`` repeated ``(file_path, line_no)`` rows are kept; callers that
    shuffle anyway remove them later on the same exchange (see ``sessionize``).
    """
    out = cleaned(eligible_lines(access_lines.select("file_path", "line_no", "value")))
    return distinct_lines(out) if dedupe else out


def eligible_files(access_lines: DataFrame) -> DataFrame:
    """The distinct eligible ``file_path`` values, exactly as stored."""
    return access_lines.select("file_path").where(is_eligible_path("file_path")).distinct()


def undecodable_files(lines: DataFrame) -> DataFrame:
    """``file_path`` of every file with at least one line holding U+FFFD."""
    return lines.where(F.col("value").contains(REPLACEMENT_CHAR)).select("file_path").distinct()


def drop_undecodable_files(lines: DataFrame) -> DataFrame:
    """Remove every line of a file that had an undecodable byte; other files are untouched."""
    return lines.join(undecodable_files(lines), "file_path", "left_anti")


def read_log_folder(spark: SparkSession, path: str | list[str], on_bad_encoding: str = "replace") -> DataFrame:
    """Read the log files of a landing directory as cleaned lines ``(file_path, value)``.

    Only top-level files with a served-log extension (any case) are read; Spark itself
    skips names starting with ``_`` or ``.``. Every line is a row, blank lines included.
    ``on_bad_encoding`` is ``"replace"`` (keep every line, with U+FFFD for bytes that are not
    UTF-8, as in a line table), ``"drop_line"`` or ``"skip_file"`` (drop the whole file).
    """
    raw = (
        spark.read.option("pathGlobFilter", LOG_GLOB)
        .option("recursiveFileLookup", "false")
        .option("lineSep", "\n")  # a carriage return alone ends no line; one before the line feed is cleaned away
        .text(path)
        .select(F.col("_metadata.file_name").alias("file_path"), F.col("value"))
    )
    valid = F.is_valid_utf8("value")
    if on_bad_encoding == "replace":
        raw = raw.withColumn("value", F.make_valid_utf8("value"))
    elif on_bad_encoding == "drop_line":
        raw = raw.where(valid)
    elif on_bad_encoding == "skip_file":
        bad = raw.where(~valid).select("file_path").distinct()
        raw = raw.join(F.broadcast(bad), "file_path", "left_anti")  # only names move, not every line
    else:
        raise ValueError(f"unknown on_bad_encoding: {on_bad_encoding!r}")
    return cleaned(raw)


def log_folder_report(spark: SparkSession, path: str) -> DataFrame:
    """Per eligible file of a landing directory: ``file_name``, ``byte_size`` in storage, ``line_count`` and ``state``.

    ``state`` is ``undecodable`` for a file with bytes that are not UTF-8 (its ``line_count`` is 0, as it gives no lines
    when such files are skipped), ``empty`` for one without a line, else ``ok``. Spark's readers pass over files
    without bytes, so names come from the listing that Spark makes of the folder; the text is read once, for the counts.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", LOG_GLOB).load(path)
    names = [unquote(file.rsplit("/", 1)[-1]) for file in found.inputFiles()]
    listed = spark.createDataFrame([(n,) for n in names if not n.startswith(("_", "."))], "file_name string")
    sizes = found.select(F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("byte_size"))
    files = listed.join(sizes, "file_name", "left").fillna(0, "byte_size")
    text = spark.read.option("pathGlobFilter", LOG_GLOB).option("lineSep", "\n").text(path)
    counts = text.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.bool_or(~F.is_valid_utf8("value")).alias("bad")
    )
    bad, lines = F.coalesce("bad", F.lit(False)), F.coalesce("lines", F.lit(0))
    return files.join(counts, "file_name", "left").select(
        "file_name", "byte_size", F.when(bad, 0).otherwise(lines).alias("line_count"),
        F.when(bad, "undecodable").when(lines == 0, "empty").otherwise("ok").alias("state"),
    )
