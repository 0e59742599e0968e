"""Column expressions for Apache Common Log Format (CLF) lines.

Everything here is a plain ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log grammar. Nine fields from the start of the line, one space apart:
#   ip ident user [time offset] "method target protocol" status size
# Java regex semantics: \S is a non-white-space run, \w is ASCII [A-Za-z0-9_].
# There is no end anchor, so a combined-format tail ("referrer" "agent") is ignored
# and a size such as 12abc matches with its leading digits.
CLF_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

# Capture group of each field in CLF_PATTERN.
GROUPS = {
    "ip": 1,
    "ident": 2,
    "user": 3,
    "time_text": 4,
    "method": 5,
    "endpoint": 6,
    "protocol": 7,
    "status_text": 8,
    "bytes_text": 9,
}

# Layout of the time field once the brackets are gone, e.g. 05/Mar/2024:10:00:00 +0000.
# Spark parses month names without regard to case.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Extensions of served log files, compared without regard to case.
LOG_EXTENSIONS = (".log", ".csv", ".txt", ".data")

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(c: Column | str) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    v = _col(c)
    v = F.when(v.startswith(BOM), F.substr(v, F.lit(2))).otherwise(v)
    return F.when(v.endswith("\r"), F.substr(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def is_eligible_path(c: Column | str) -> Column:
    """True for a top-level, non-hidden, non-temporary file with a served-log extension."""
    p = _col(c)
    low = F.lower(p)
    ext = low.endswith(LOG_EXTENSIONS[0])
    for e in LOG_EXTENSIONS[1:]:
        ext = ext | low.endswith(e)
    return ~p.contains("/") & ~p.startswith("_") & ~p.startswith(".") & ext


def is_clf(c: Column | str) -> Column:
    """True when the line starts with the access-log grammar."""
    return _col(c).rlike(CLF_PATTERN)


def clf_field(c: Column | str, name: str) -> Column:
    """The captured text of one grammar field ('' when the line does not match)."""
    return F.regexp_extract(_col(c), CLF_PATTERN, GROUPS[name])


def clf_tokens(c: Column | str) -> Column:
    """The first nine white-space separated pieces of a line, the last holding the rest.

    On a line that matches ``CLF_PATTERN`` every field before the size is a run of
    non-white-space characters followed by exactly one white-space character, so the
    pieces are: ip, ident, user, ``[time``, ``offset]``, ``"method``, endpoint,
    ``protocol"``, status, and the size followed by anything else. One split replaces a
    regex match per field; Spark evaluates it once per row. Lines whose only white space is
    the blank, nearly all, are split at that character, which needs no regex.
    """
    line = _col(c)
    other_space = reduce(or_, (line.contains(space) for space in "\t\n\v\f\r"))
    return F.when(other_space, F.split(line, r"\s", 10)).otherwise(F.split(line, " ", 10))


def token_fields(tokens: Column) -> dict[str, Column]:
    """Typed-request fields from ``clf_tokens`` of a matching line.

    Pieces are read with ``get`` (NULL past the end), so evaluating the fields on a line
    that does not match -- wherever the optimizer places the grammar filter -- never fails.
    ``ip`` is declared as never NULL, which it is not on a matching line: a join on the client
    then needs no NULL filter, which Spark would evaluate by splitting every line again.
    """
    def piece(i: int) -> Column:
        return F.get(tokens, i)

    time_text = F.concat(F.substr(piece(3), F.lit(2)), F.lit(" "), F.substr(piece(4), F.lit(1), F.lit(5)))
    protocol = piece(7)
    return {
        "ip": F.coalesce(piece(0), F.lit("")),
        "time_text": time_text,
        "method": F.substr(piece(5), F.lit(2)),
        "endpoint": piece(6),
        "protocol": F.substr(protocol, F.lit(1), F.length(protocol) - 1),
        "status_text": piece(8),
        "bytes_text": F.regexp_extract(piece(9), r"^\d+", 0),
    }


def strip_brackets(c: Column | str) -> Column:
    """Remove every square bracket from a time text."""
    return F.translate(_col(c), "[]", "")


def clf_timestamp(c: Column | str) -> Column:
    """Parse a CLF time text (with its UTC offset) to an instant; NULL if it names no real time.

    The single white-space character before the offset may be any white space, so it is
    normalised to a blank before parsing.
    """
    text = F.regexp_replace(strip_brackets(c), r"\s", " ")
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def clf_timestamp_normalised(c: Column | str) -> Column:
    """As ``clf_timestamp`` for a time text whose separator is already a blank."""
    return F.try_to_timestamp(_col(c), F.lit(TIME_FORMAT))


def status_int(c: Column | str) -> Column:
    """Three status digits as INT ('007' gives 7)."""
    return _col(c).try_cast("int")


def bytes_long(c: Column | str) -> Column:
    """A digit run as BIGINT, NULL above 9223372036854775807."""
    return _col(c).try_cast("long")
