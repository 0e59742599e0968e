"""Writing sessions out and reading them back.

Each format has its own path suffix, so outputs of different formats never mix:

==========  ===============  ==============================================================
format      path             content
==========  ===============  ==============================================================
parquet     ``<out>``        all six columns, Snappy-compressed
json        ``<out>_json``   JSON Lines, events as a nested array of objects
csv         ``<out>_csv``    header row; ``events`` carried as JSON text in ``events_json``
text        ``<out>_text``   header row; no events; UTC times as ``yyyy-MM-dd HH:mm:ss.S``
==========  ===============  ==============================================================

Each write replaces the earlier output at its path (``weblogkit.sinks.replace``), so a plain Spark
read of the path gives the newest sessions only. It takes effect once it is complete and confirmed by
reading it back (data files must exist). Times keep microseconds in every format that carries full instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import EVENT, SESSION_SUMMARY, SESSIONS
from .replace import replace_output

FORMATS = ("parquet", "json", "csv", "text")
SUFFIX = {"parquet": "", "json": "_json", "csv": "_csv", "text": "_text"}

# Instant text with microseconds and the zone offset, so a read-back gives the same instant.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_SCHEMA = T.StructType([f for f in SESSION_SUMMARY.fields] + [T.StructField("events_json", T.StringType())])
TEXT_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("session_start", T.StringType()),
    T.StructField("session_end", T.StringType()),
    T.StructField("events_count", T.LongType()),
])

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": INSTANT_FORMAT}


def output_path(path: str, fmt: str) -> str:
    """Where a format writes for the base output path ``path``."""
    return path + SUFFIX[fmt]


def _confirm(reader: DataFrame, path: str) -> DataFrame:
    if not reader.inputFiles():
        raise RuntimeError(f"no data files at {path}")
    return reader


def read_sessions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the sessions that ``write_sessions`` left in ``fmt`` at the base output path ``path``."""
    return _read(spark, output_path(path, fmt), fmt)


def _read(spark: SparkSession, p: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return _confirm(spark.read.schema(SESSIONS).parquet(p), p)
    if fmt == "json":
        return _confirm(spark.read.schema(SESSIONS).option("timestampFormat", INSTANT_FORMAT).json(p), p)
    if fmt == "csv":
        return _confirm(spark.read.schema(CSV_SCHEMA).options(**_CSV_OPTIONS).option("multiLine", "true").csv(p), p)
    if fmt == "text":
        return _confirm(
            spark.read.schema(TEXT_SCHEMA).options(header="true", quote='"', escape='"', nullValue="null")
            .option("multiLine", "true").csv(p),
            p,
        )
    raise ValueError(f"unknown format {fmt!r}")


def _utc_text(c: str):
    """Readable UTC time with tenths of a second, so whole seconds end in '.0'."""
    # Built from the instant itself: a local time is ambiguous when clocks are set back.
    micros = F.unix_micros(c)
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    tenths = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / 100_000)
    parts = [F.floor(tenths / 36_000), F.floor(tenths / 600) % 60, F.floor(tenths / 10) % 60, tenths % 10]
    return F.when(micros.isNotNull(), F.format_string("%s %02d:%02d:%02d.%d", day.cast("string"), *parts))


def events_json(events: str = "events"):
    """The event list as a JSON array of objects (timestamp, method, endpoint, status)."""
    return F.to_json(F.col(events), {"timestampFormat": INSTANT_FORMAT})


def parse_events_json(c: str = "events_json"):
    """Inverse of ``events_json``."""
    return F.from_json(F.col(c), T.ArrayType(EVENT), {"timestampFormat": INSTANT_FORMAT})


def _write(sessions: DataFrame, p: str, fmt: str) -> None:
    if fmt == "parquet":
        sessions.write.option("compression", "snappy").parquet(p)
    elif fmt == "json":
        sessions.write.option("timestampFormat", INSTANT_FORMAT).json(p)
    elif fmt == "csv":
        flat = sessions.select(*[f.name for f in SESSION_SUMMARY.fields], events_json().alias("events_json"))
        flat.write.options(**_CSV_OPTIONS).csv(p)
    else:
        flat = sessions.select(
            "ip", "session_id", _utc_text("session_start").alias("session_start"),
            _utc_text("session_end").alias("session_end"), "events_count",
        )
        flat.write.options(header="true", quote='"', escape='"', nullValue="null").csv(p)
    _read(sessions.sparkSession, p, fmt)


def write_sessions(sessions: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write sessions in one format, replacing earlier output at its path; returns that path."""
    if fmt not in SUFFIX:
        raise ValueError(f"unknown format {fmt!r}")
    p = output_path(path, fmt)
    replace_output(sessions.sparkSession, p, lambda fresh: _write(sessions, fresh, fmt))
    return p


def write_in_first_format(sessions: DataFrame, path: str, formats: tuple[str, ...] = FORMATS) -> tuple[str, str]:
    """Write in the first format that succeeds; returns the format and where it wrote.

    Formats are tried in order and the first complete write wins; no later one runs. If
    every format fails, the last error is raised: success is never reported without a
    complete write.
    """
    error: Exception | None = None
    for fmt in formats:
        try:
            return fmt, write_sessions(sessions, path, fmt)
        except Exception as exc:  # any failure of this format moves on to the next one
            error = exc
    raise RuntimeError(f"every format failed for {path}") from error


def write_with_fallback(sessions: DataFrame, path: str, formats: tuple[str, ...] = FORMATS) -> DataFrame:
    """As ``write_in_first_format``; gives one row ``format, path, sessions``."""
    fmt, written = write_in_first_format(sessions, path, formats)
    count = read_sessions(sessions.sparkSession, path, fmt).agg(F.count(F.lit(1)).alias("sessions"))
    return count.select(F.lit(fmt).alias("format"), F.lit(written).alias("path"), "sessions")
