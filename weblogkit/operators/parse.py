"""Lines to typed requests.

``parse_lines`` is a narrow ``where`` + ``select`` on the line table: no shuffle, no UDF,
all inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clf import (
    bytes_long,
    clf_field,
    clf_timestamp_normalised,
    clf_tokens,
    is_clf,
    status_int,
    token_fields,
)
from ..schemas import REQUEST_COLUMNS


def clf_filter(lines: DataFrame, column: str = "value") -> DataFrame:
    """Keep the lines that start with the access-log grammar, unchanged."""
    return lines.where(is_clf(column))


def parse_rejects(lines: DataFrame, column: str = "value") -> DataFrame:
    """The lines that do not start with the grammar (blank and junk lines included)."""
    return lines.where(~is_clf(column))


def clf_extract(lines: DataFrame, column: str = "value", keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Matching lines split into their seven kept text fields (ident and user dropped)."""
    v = F.col(column)
    kept = [c for c in keep if c in lines.columns]
    fields = ["ip", "time_text", "method", "endpoint", "protocol", "status_text", "bytes_text"]
    return clf_filter(lines, column).select(*kept, *[clf_field(v, f).alias(f) for f in fields])


def parse_lines(lines: DataFrame, column: str = "value", keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Matching lines as typed requests, plus any ``keep`` columns present (line identity).

    ``timestamp`` is NULL when the time text names no real instant; ``bytes`` is NULL when
    the size overflows a BIGINT. Neither drops the row.
    """
    kept = [c for c in keep if c in lines.columns]
    f = token_fields(clf_tokens(column))
    return clf_filter(lines, column).select(
        *kept,
        f["ip"].alias("ip"),
        clf_timestamp_normalised(f["time_text"]).alias("timestamp"),
        f["method"].alias("method"),
        f["endpoint"].alias("endpoint"),
        f["protocol"].alias("protocol"),
        status_int(f["status_text"]).alias("status"),
        bytes_long(f["bytes_text"]).alias("bytes"),
    )


def parse_access_log(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed requests ``ip, timestamp, method, endpoint, protocol, status, bytes``."""
    return parse_lines(lines, column, keep=()).select(*REQUEST_COLUMNS)


# DuckDB statement over a view ``access_lines`` that computes the parsed requests of eligible,
# distinct lines independently of Spark (RE2 regexes and calendar arithmetic instead of Spark's
# datetime parser); the tests compare ``parse_access_log`` with it.
PARSED_REQUESTS_SQL = r"""
WITH lines AS (
  SELECT file_path, line_no, any_value(value) AS value
  FROM access_lines
  WHERE position('/' IN file_path) = 0 AND NOT starts_with(file_path, '_')
    AND NOT starts_with(file_path, '.')
    AND regexp_matches(lower(file_path), '\.(log|csv|txt|data)$')
  GROUP BY file_path, line_no
), cleaned AS (
  SELECT file_path, line_no, regexp_replace(value, '^\x{FEFF}|\r$', '', 'g') AS value FROM lines
), matched AS (
  SELECT file_path, line_no, value,
         regexp_extract(value,
           '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
           ['ip', 'ident', 'usr', 't', 'method', 'endpoint', 'protocol', 'status', 'bytes']) AS m
  FROM cleaned
  WHERE regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
), timed AS (
  SELECT *, regexp_extract(m.t,
           '^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})$',
           ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'sign', 'oh', 'om']) AS p
  FROM matched
), dated AS (
  SELECT *, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                          lower(p.mon)) AS mon_no
  FROM timed
)
SELECT file_path, line_no, m.t AS time_text, m.ip AS ip,
       CASE WHEN p.d <> '' AND mon_no IS NOT NULL
                 AND CAST(p.hh AS INT) <= 23 AND CAST(p.mi AS INT) <= 59 AND CAST(p.ss AS INT) <= 59
                 AND CAST(p.om AS INT) <= 59 AND CAST(p.oh AS INT) * 60 + CAST(p.om AS INT) <= 18 * 60
            THEN try_strptime(p.y || '-' || mon_no || '-' || p.d, '%Y-%m-%d')
                 + to_seconds(CAST(p.hh AS INT) * 3600 + CAST(p.mi AS INT) * 60 + CAST(p.ss AS INT))
                 - to_seconds((CASE p.sign WHEN '-' THEN -1 ELSE 1 END)
                              * (CAST(p.oh AS INT) * 3600 + CAST(p.om AS INT) * 60))
       END AS "timestamp",
       m.method AS method, m.endpoint AS endpoint, m.protocol AS protocol,
       CAST(m.status AS INTEGER) AS status, TRY_CAST(m.bytes AS BIGINT) AS bytes
FROM dated
"""
