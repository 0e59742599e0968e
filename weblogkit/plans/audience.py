"""Where traffic comes from and what sends it: referrers, user-agent families and the
links that lead to missing pages.

The reports read the combined-format tail of landed lines (see
``weblogkit.functions.combined``); the agent report also reads the edge feed, whose
records carry the agent as a column. Each is one partially aggregated ``groupBy`` over
narrow rows, so a hot referrer or agent is combined map-side before the shuffle; the
distinct-client counts shuffle at most one row per (group, client) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clf import clf_tokens, is_clf, status_int, token_fields
from ..functions.combined import agent_family, referrer, referrer_host, referrer_kind, referrer_path, user_agent
from ..sources.landing import LINE_KEY, distinct_lines, landed_lines
from .records import dedup_request_records, normalise_client


def combined_requests(access_lines: DataFrame) -> DataFrame:
    """Per distinct parsed line: ``file_path, line_no, ip, referrer, agent``.

    ``referrer`` and ``agent`` are NULL on lines without a combined-format tail. The
    fields are cut before repeated loads are removed, so the deduplicating shuffle
    carries them instead of the whole line.
    """
    v = F.col("value")
    lines = landed_lines(access_lines, dedupe=False).where(is_clf(v))
    cut = lines.select(
        *LINE_KEY,
        F.get(clf_tokens(v), 0).alias("ip"),
        referrer(v).alias("referrer"),
        user_agent(v).alias("agent"),
    )
    return distinct_lines(cut)


def referrer_traffic(access_lines: DataFrame) -> DataFrame:
    """Per referrer of combined-format requests: ``referrer_kind, referrer_host, referrer_path,
    requests, clients``.

    ``referrer_kind`` is ``none`` (no referrer: "-" or empty), ``url`` (an absolute URL,
    split into lower-cased host and path without query) or ``other``. Lines without a
    combined-format tail carry no referrer and are not counted.
    """
    ref = F.col("referrer")
    return (
        combined_requests(access_lines)
        .where(ref.isNotNull())
        .groupBy(
            referrer_kind(ref).alias("referrer_kind"),
            referrer_host(ref).alias("referrer_host"),
            referrer_path(ref).alias("referrer_path"),
        )
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def agent_families(access_lines: DataFrame, request_records: DataFrame) -> DataFrame:
    """Requests and distinct clients per user-agent family, per source.

    ``source`` is ``logs`` (distinct parsed lines; lines without an agent field are
    ``unknown``) or ``feed`` (edge records, redelivered copies counted once, client
    addresses normalised).
    """
    logs = combined_requests(access_lines).select(
        F.lit("logs").alias("source"), agent_family("agent").alias("family"), "ip"
    )
    feed = dedup_request_records(request_records).select(
        F.lit("feed").alias("source"), agent_family("user_agent").alias("family"), normalise_client("ip").alias("ip")
    )
    return (
        logs.unionByName(feed)
        .groupBy("source", "family")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def not_found_links(access_lines: DataFrame) -> DataFrame:
    """Per endpoint that answered 404 and per referrer: ``endpoint, referrer_kind,
    referrer_host, referrer_path, requests, clients``.

    The broken-link report: a ``url`` referrer names the page holding a link to a missing
    endpoint, while ``none`` (no referrer) mostly marks typed or probed addresses.
    Referrer parts are those of ``referrer_traffic``; a line without a combined-format tail
    is counted with ``referrer_kind`` ``unknown``. Repeated loads of a line count once;
    the 404 lines are picked and cut to narrow fields before that deduplicating shuffle,
    and a hot missing endpoint is combined map-side.
    """
    v = F.col("value")
    fields = token_fields(clf_tokens(v))
    lines = landed_lines(access_lines, dedupe=False).where(is_clf(v))
    missing = lines.where(status_int(fields["status_text"]) == 404).select(
        *LINE_KEY, fields["ip"].alias("ip"), fields["endpoint"].alias("endpoint"), referrer(v).alias("referrer")
    )
    ref = F.col("referrer")
    return (
        distinct_lines(missing)
        .groupBy(
            "endpoint",
            F.coalesce(referrer_kind(ref), F.lit("unknown")).alias("referrer_kind"),
            referrer_host(ref).alias("referrer_host"),
            referrer_path(ref).alias("referrer_path"),
        )
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


__all__ = ["agent_families", "combined_requests", "not_found_links", "referrer_traffic"]
