"""Following sessions from one run to a later one over more logs.

Sessions are numbered per client in time order, so late logs renumber them. More requests only extend or
join sessions: each session of the earlier run lies inside exactly one of the later run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_id_map(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per session of ``earlier``: ``ip, old_session_id, new_session_id`` in ``later``, and ``change``.

    ``change`` is ``merged`` if another earlier session went to the same one, ``same`` if it has as many requests
    as before, else ``grown``. Both inputs are session summaries (``ip, session_id, session_start, events_count``).

    The later session that holds an earlier one is the last that starts no later, so one ordered pass over
    both runs' sessions of a client finds it; sessions are never paired with each other. A session of
    requests without a time sorts first and goes to the later one of its kind.
    """
    columns = ["ip", "session_id", "session_start", "events_count"]
    both = earlier.select(*columns, F.lit(True).alias("old")).unionByName(later.select(*columns, F.lit(False).alias("old")))
    upto = Window.partitionBy("ip").orderBy("session_start", "old").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holder = F.last(F.when(~F.col("old"), F.struct("session_id", "events_count")), ignorenulls=True).over(upto)
    mapped = both.withColumn("new", holder).where("old")
    shared = F.count(F.lit(1)).over(Window.partitionBy("ip", "new.session_id")) > 1
    change = F.when(shared, "merged").when(F.col("new.events_count") == F.col("events_count"), "same").otherwise("grown")
    return mapped.select("ip", F.col("session_id").alias("old_session_id"), F.col("new.session_id").alias("new_session_id"), change.alias("change"))
