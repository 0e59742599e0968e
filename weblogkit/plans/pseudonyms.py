"""Access logs that can be shared: client addresses become pseudonyms, user names go.

A pseudonym is a keyed hash (HMAC-SHA256) of the exact address: equal addresses stay equal in all files and in
all runs with one key, so sessions can still be analysed, and nobody without the key can test an address.
The key travels to the tasks inside the hashing function alone. It is no literal of the query, so it
shows in no plan, event log or written file.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clf import clf_tokens, is_clf
from ..sinks.replace import replace_output
from ..sources.landing import LINE_KEY, distinct_lines, landed_lines

#: Hexadecimal digits of a pseudonym; 160 bits, so that different addresses never meet in practice.
DIGITS = 40


def pseudonym(ip: Column, key: bytes) -> Column:
    """The pseudonym of an address under ``key``, without white space."""
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")

    @F.pandas_udf("string")
    def hashed(ips: pd.Series) -> pd.Series:
        codes, found = pd.factorize(ips)
        names = [hmac.new(key, one.encode(), hashlib.sha256).hexdigest()[:DIGITS] for one in found]
        return pd.Series([names[c] if c >= 0 else None for c in codes])

    return hashed(ip)


def pseudonymized_lines(access_lines: DataFrame, key: bytes) -> DataFrame:
    """Per parsed line ``file_path, line_no, client`` (the pseudonym) and ``entry``, the line from its time on.

    Lines that do not parse are left out, since an address may stand anywhere in them.
    """
    v = F.col("value")
    tokens = clf_tokens(v)
    before = sum((F.length(F.get(tokens, i)) + 1 for i in range(3)), F.lit(1))
    lines = landed_lines(access_lines, dedupe=False).where(is_clf(v))
    cut = distinct_lines(lines.select(*LINE_KEY, F.get(tokens, 0).alias("ip"), F.substr(v, before).alias("entry")))
    return cut.select(*LINE_KEY, pseudonym(F.col("ip"), key).alias("client"), "entry")


def write_shared_log(lines: DataFrame, path: str) -> None:
    """Writes pseudonymized lines as log text, replacing earlier output at ``path``."""
    text = lines.select(F.concat("client", F.lit(" - - "), "entry").alias("value"))
    replace_output(lines.sparkSession, path, lambda fresh: text.write.text(fresh))
