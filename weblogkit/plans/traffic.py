"""Traffic reports over parsed requests ``ip, timestamp, method, endpoint, protocol, status, bytes``.

Every report is one or two partially aggregated ``groupBy`` steps, so a hot client,
endpoint or hour is combined map-side before it is shuffled. Rankings never sort the
full key space: they rank the (small) set of distinct counts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import address_network
from ..functions.frames import with_one_row
from ..functions.time import iso_week_monday, utc_date, utc_hour, utc_minute
from ..operators.sessionize import event_struct, session_summaries, tag_requests

# Inactivity timeouts, in minutes, compared by the timeout sweep.
SWEEP_TIMEOUTS = (0, 1, 5, 10, 15, 30, 60, 120, 240)

HOUR_SECONDS = 3600

# Trailing windows, in days, of the rolling active-client counts (daily, weekly, monthly).
ROLLING_WINDOWS = (1, 7, 28)

# Longest pause, in minutes, the gap histogram reports separately; longer ones share this bucket.
GAP_HISTOGRAM_CAP = 240


def _is_5xx(status: str = "status"):
    return F.col(status).between(500, 599)


def request_tags(keyed_requests: DataFrame, timeout_minutes: int = 30, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """Per request: ``ip, timestamp, prev_time, gap_minutes, new_session, session_id``."""
    return tag_requests(keyed_requests, timeout_minutes, dedupe_keys=dedupe_keys).select(
        "ip", "timestamp", "prev_time", "gap_minutes", "new_session", "session_id"
    )


def request_events(requests: DataFrame) -> DataFrame:
    """``ip, event``: each request packed as (timestamp, method, endpoint, status)."""
    return requests.select("ip", event_struct().alias("event"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Per UTC hour with requests: requests, distinct clients, bytes (NULL if all unknown)."""
    return (
        requests.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("distinct_clients"),
            F.try_sum("bytes").alias("bytes"),
        )
    )


def status_daily(requests: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day (NULL for unknown times) and status."""
    return requests.groupBy(utc_date("timestamp").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("bytes").alias("bytes")
    )


def error_rate_by_endpoint(requests: DataFrame) -> DataFrame:
    """Per endpoint: requests, server errors (5xx) and their share."""
    return (
        requests.groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(_is_5xx()).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def hourly_errors(requests: DataFrame) -> DataFrame:
    """Per UTC hour with timed requests: ``hour, requests, errors`` (server errors, 5xx)."""
    return (
        requests.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(_is_5xx()).alias("errors"))
    )


def spikes_over_hours(hourly: DataFrame, baseline_hours: int = 24, factor: float = 3.0, min_errors: int = 5) -> DataFrame:
    """Error rate, baseline rate and spike flag for hourly ``hour, requests, errors`` rows.

    ``baseline_rate`` pools the errors and requests of the ``baseline_hours`` clock hours
    before the hour (NULL when none of them had traffic). ``spike`` is true when the hour has
    at least ``min_errors`` errors and a rate above ``factor`` times the baseline, NULL when
    there is no baseline. The trailing window runs over hours, so its single ordered
    partition holds one row per hour of the span, whatever the traffic.
    """
    if baseline_hours < 1:
        raise ValueError(f"baseline_hours must be positive, got {baseline_hours!r}")
    before = Window.orderBy(F.unix_seconds("hour")).rangeBetween(-baseline_hours * HOUR_SECONDS, -HOUR_SECONDS)
    base = F.sum("errors").over(before) / F.sum("requests").over(before)
    rate = F.col("errors") / F.col("requests")
    return (
        hourly.withColumn("baseline_rate", base)
        .select(
            "hour", "requests", "errors", rate.alias("error_rate"), "baseline_rate",
            F.when(F.col("baseline_rate").isNotNull(),
                   (F.col("errors") >= min_errors) & (rate > F.lit(factor) * F.col("baseline_rate"))).alias("spike"),
        )
    )


def error_spikes_hourly(
    requests: DataFrame, baseline_hours: int = 24, factor: float = 3.0, min_errors: int = 5
) -> DataFrame:
    """Per UTC hour with requests: server errors (5xx), their rate, the trailing-day baseline and a spike flag.

    Requests are first reduced to one row per hour (``hourly_errors``); ``spikes_over_hours``
    then compares each hour with the hours before it.
    """
    return spikes_over_hours(hourly_errors(requests), baseline_hours, factor, min_errors)


def client_status_profile(requests: DataFrame) -> DataFrame:
    """Per client: requests by status class 2xx, 3xx, 4xx, 5xx and other."""
    s = F.col("status")
    classes = {
        "s2xx": s.between(200, 299),
        "s3xx": s.between(300, 399),
        "s4xx": s.between(400, 499),
        "s5xx": s.between(500, 599),
    }
    other = ~s.between(200, 599) | s.isNull()
    return requests.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(c).alias(n) for n, c in classes.items()],
        F.count_if(other).alias("other"),
    )


def endpoint_bandwidth(requests: DataFrame) -> DataFrame:
    """Per endpoint: requests, requests with a known size, total, mean and largest bytes, share of all bytes.

    A size too large for a long is NULL and counts as unknown; so is a total. The grand total is summed
    from the per-endpoint rows (the same exchange, reused) and attached as a one-row
    broadcast; the share is NULL when no size is known at all.
    """
    per = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("bytes").alias("sized_requests"),
        F.try_sum("bytes").alias("total_bytes"),
        F.avg("bytes").alias("mean_bytes"),
        F.max("bytes").alias("max_bytes"),
    )
    total = per.agg(F.sum(F.col("mean_bytes") * F.col("sized_requests")).alias("_all"))
    return with_one_row(per, total).select(
        "endpoint", "requests", "sized_requests", "total_bytes", "mean_bytes", "max_bytes",
        F.try_divide(F.col("total_bytes").cast("double"), F.col("_all")).alias("bytes_share"),
    )


def client_network_traffic(requests: DataFrame) -> DataFrame:
    """Per client network (IPv4 /24, IPv6 /64, parent domain of a host name, or other):
    requests, distinct clients, 4xx and 5xx answers, bytes, first and last request.

    Requests are first combined per (network, client) with a map-side partial aggregate,
    so a hot client reaches the per-network step as a handful of partial rows; the
    per-network step is partially aggregated again before its own shuffle, which makes a
    network with many clients cheap as well. Requests with no address are left out.
    """
    per_client = (
        requests.where(F.col("ip").isNotNull())
        .withColumn("_net", address_network("ip"))
        .groupBy(F.col("_net.kind").alias("kind"), F.col("_net.network").alias("network"), "ip")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status").between(400, 499)).alias("e4"),
            F.count_if(_is_5xx()).alias("e5"),
            F.sum(F.col("bytes").cast("decimal(20,0)")).alias("b"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    return per_client.groupBy("kind", "network").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("clients"),
        F.sum("e4").alias("errors_4xx"),
        F.sum("e5").alias("errors_5xx"),
        F.sum("b").try_cast("bigint").alias("total_bytes"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def client_peak_rate(requests: DataFrame) -> DataFrame:
    """Per client: timed requests, active UTC minutes, the busiest minute, its requests, mean per active minute.

    The busiest minute is the earliest of those with the most requests, the figure a
    per-minute rate limit is set against. Requests are counted per (client, minute) with a
    map-side partial aggregate, so a hot client reaches the per-client step as at most one
    row per active minute, and that step is partially aggregated again before its shuffle.
    """
    per_minute = (
        requests.where(F.col("timestamp").isNotNull())
        .groupBy("ip", utc_minute("timestamp").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_minute.groupBy("ip").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.min_by("minute", F.struct(F.negative("n"), F.col("minute"))).alias("peak_minute"),
        F.max("n").alias("peak_requests"),
    ).withColumn("mean_per_active_minute", F.col("requests") / F.col("active_minutes"))


def client_daily_rollup(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """One row per client and UTC day with timed requests: a compact table for later reports.

    Columns ``ip, day, requests, sessions_started, total_bytes, distinct_endpoints,
    s2xx, s3xx, s4xx, s5xx, other, first_seen, last_seen``. ``sessions_started`` counts the
    sessions (from ``summaries``) whose first request falls on that day, so it sums to the
    timed sessions. Both sides are aggregated to one row per (ip, day) before they are
    joined, so the join moves per-client-day rows, never request rows.
    """
    s = F.col("status")
    classes = {
        "s2xx": s.between(200, 299), "s3xx": s.between(300, 399),
        "s4xx": s.between(400, 499), "s5xx": s.between(500, 599),
    }
    per_day = (
        requests.where(F.col("timestamp").isNotNull())
        .groupBy("ip", utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.try_sum("bytes").alias("total_bytes"),
            F.count_distinct("endpoint").alias("distinct_endpoints"),
            *[F.count_if(c).alias(n) for n, c in classes.items()],
            F.count_if(~s.between(200, 599) | s.isNull()).alias("other"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    started = (
        summaries.where(F.col("session_start").isNotNull())
        .groupBy("ip", utc_date("session_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions_started"))
    )
    return per_day.join(started, ["ip", "day"], "left").select(
        "ip", "day", "requests", F.coalesce("sessions_started", F.lit(0)).alias("sessions_started"),
        "total_bytes", "distinct_endpoints", *classes, "other", "first_seen", "last_seen",
    )


def top_by_count(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    """Rows whose competition rank on ``count_col`` (1 + rows with more) is at most ``k``.

    The rank is computed over the distinct count values, then joined back. Distinct
    positive counts that add up to N rows number at most about sqrt(2N) (some 1.5 million
    for 10^12 requests), so their one ordered window fits a single task; at most ``k``
    count values can rank within ``k``, so that side is broadcast with a proven bound.
    """
    values = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        values.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1))
        .where(F.col("rank") <= k)
        .select(count_col, F.col("rank").cast("int").alias("rank"))
    )
    return counts.join(F.broadcast(ranks), count_col)


def top_clients(requests: DataFrame, k: int = 20) -> DataFrame:
    """Clients ranked by parsed requests, every client with rank <= k (ties kept)."""
    counts = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return top_by_count(counts, "requests", k).select("ip", "requests", "rank")


def top_endpoints(requests: DataFrame, k: int = 50) -> DataFrame:
    """Endpoints ranked by requests, with distinct clients; every endpoint with rank <= k."""
    counts = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_clients")
    )
    return top_by_count(counts, "requests", k).select("endpoint", "requests", "distinct_clients", "rank")


def _client_days(requests: DataFrame, period) -> DataFrame:
    return requests.where(F.col("timestamp").isNotNull()).select("ip", period.alias("period")).distinct()


def new_vs_returning_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day: active clients, clients first seen that day, and returning clients.

    A client's first day is a window over its distinct active days, so the window holds
    at most one row per day of the client's history, however busy it is.
    """
    days = _client_days(requests, utc_date("timestamp"))
    first = F.min("period").over(Window.partitionBy("ip"))
    return (
        days.withColumn("_first", first)
        .groupBy(F.col("period").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("active_clients"),
            F.count_if(F.col("period") == F.col("_first")).alias("new_clients"),
        )
        .withColumn("returning_clients", F.col("active_clients") - F.col("new_clients"))
    )


def rolling_active_clients(requests: DataFrame, widths: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    """Per UTC day with requests: distinct clients active in the trailing 1, 7 and 28 days, and stickiness.

    Columns ``day``, ``active_<w>d`` for each width ``w`` (the window ends on ``day`` and
    includes it) and ``stickiness`` = clients of the narrowest / of the widest window.

    Plan. A client active on day ``a`` counts for days ``a .. a + w - 1``. Per client these
    ranges are merged into islands by one window over its distinct active days (at most one
    row per day of its history, however busy it is), and each island becomes a +1 on its
    first day and a -1 on the day after it ends. A running sum of the per-day totals along
    the calendar gives every day's active clients. The shuffled volume grows with the
    clients' islands rather than ``w`` times their active days, and the ordered step holds
    one row per calendar day and width.
    """
    widths = sorted({int(w) for w in widths})
    if not widths or widths[0] < 1:
        raise ValueError(f"window widths must be positive, got {widths!r}")
    days = _client_days(requests, utc_date("timestamp")).withColumnRenamed("period", "day")
    by_client = Window.partitionBy("ip").orderBy("day")
    so_far = by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gapped = days.withColumn("_gap", F.datediff("day", F.lag("day").over(by_client)))
    # a day opens a new island of width w when the client was idle for w days or more before it
    opens = {w: F.when(F.col("_gap").isNull() | (F.col("_gap") > w), 1).otherwise(0) for w in widths}
    tagged = gapped.select("ip", "day", F.array(*[
        F.struct(F.lit(w).alias("w"), F.sum(opens[w]).over(so_far).alias("island")) for w in widths
    ]).alias("_islands"))
    islands = (
        tagged.select("ip", "day", F.explode("_islands").alias("_i"))
        .groupBy("ip", F.col("_i.w").alias("_w"), F.col("_i.island").alias("_island"))
        .agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    )
    events = islands.select("_w", F.explode(F.array(
        F.struct(F.col("_first").alias("day"), F.lit(1).alias("delta"), F.lit(False).alias("seen")),
        F.struct(F.date_add("_last", F.col("_w")).alias("day"), F.lit(-1).alias("delta"), F.lit(False).alias("seen")),
    )).alias("_e"))
    seen = days.select("day").distinct().select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"), F.col("day"), F.lit(0).alias("delta"), F.lit(True).alias("seen")) for w in widths
    ])).alias("_e"))
    per_day = (
        events.select("_w", "_e.day", "_e.delta", "_e.seen")
        .unionByName(seen.select(F.col("_e.w").alias("_w"), "_e.day", "_e.delta", "_e.seen"))
        .groupBy("_w", "day")
        .agg(F.sum("delta").alias("_delta"), F.max("seen").alias("_seen"))
    )
    running = F.sum("_delta").over(
        Window.partitionBy("_w").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    active = (
        per_day.withColumn("_active", running)
        .where("_seen")
        .groupBy("day")
        .agg(*[F.max(F.when(F.col("_w") == w, F.col("_active"))).cast("long").alias(f"active_{w}d") for w in widths])
    )
    return active.withColumn("stickiness", F.col(f"active_{widths[0]}d") / F.col(f"active_{widths[-1]}d"))


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Clients per (cohort week, weeks since): cohort = the ISO week of a client's first request."""
    weeks = _client_days(requests, iso_week_monday("timestamp"))
    cohort = F.min("period").over(Window.partitionBy("ip"))
    return (
        weeks.withColumn("cohort_week", cohort)
        .withColumn("week_offset", (F.datediff("period", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("clients"))
    )


def labelled_bot_traffic_daily(requests: DataFrame, client_labels: DataFrame) -> DataFrame:
    """Per UTC day: requests split by the client's label (bot, human, unlabelled).

    Requests are first reduced to (day, client) counts, so the label join sees one row per
    active client-day rather than one per request.
    """
    per_client = requests.groupBy(utc_date("timestamp").alias("day"), "ip").agg(F.count(F.lit(1)).alias("n"))
    labels = client_labels.select("ip", "is_bot")
    joined = per_client.join(labels, "ip", "left")
    return joined.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)).alias("bot_requests"),
        F.coalesce(F.sum(F.when(~F.col("is_bot"), F.col("n"))), F.lit(0)).alias("human_requests"),
        F.coalesce(F.sum(F.when(F.col("is_bot").isNull(), F.col("n"))), F.lit(0)).alias("unlabelled_requests"),
    )


def approx_distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct clients (relative std. error ``rsd``)."""
    return (
        requests.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct("ip", rsd).alias("clients_approx"))
    )


def approx_top_endpoints(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Endpoints with at least ``share`` of all requests, with their request counts.

    Counts are exact (a partially aggregated count per endpoint is already cheap); the
    total is a one-row aggregate broadcast to the filter.
    """
    counts = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests_approx"))
    total = requests.agg(F.count(F.lit(1)).alias("_total"))
    return (
        with_one_row(counts, total)
        .where(F.col("requests_approx") >= F.lit(share) * F.col("_total"))
        .select("endpoint", "requests_approx")
    )


def session_gap_histogram(keyed_requests: DataFrame, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """Pauses between a client's consecutive timed requests, in whole minutes (capped at 240)."""
    tags = tag_requests(keyed_requests, 30, dedupe_keys=dedupe_keys)
    gap_s = F.unix_seconds("timestamp") - F.unix_seconds("prev_time")
    minute = F.least(F.floor(gap_s / 60), F.lit(GAP_HISTOGRAM_CAP)).cast("long")
    return (
        tags.where(F.col("timestamp").isNotNull() & F.col("prev_time").isNotNull())
        .groupBy(minute.alias("gap_minute"))
        .agg(F.count(F.lit(1)).alias("gaps"))
    )


def sessionize_timeout_sweep(
    keyed_requests: DataFrame,
    timeouts: Sequence[int] = SWEEP_TIMEOUTS,
    dedupe_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Sessions and mean requests per session for each timeout, from one pass over the gaps.

    A session opens at each client's first timed request and at every gap above the
    timeout; a client's NULL-time requests add one more session. So one tagging pass and
    one aggregate with a conditional count per timeout answer every timeout at once.
    """
    tags = tag_requests(keyed_requests, 30, dedupe_keys=dedupe_keys)
    gap_s = F.unix_seconds("timestamp") - F.unix_seconds("prev_time")
    timed = F.col("timestamp").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(timed & F.col("prev_time").isNull()).alias("firsts"),
        F.count_distinct(F.when(~timed, F.col("ip"))).alias("null_clients"),
    ]
    aggs += [F.count_if(gap_s > t * 60).alias(f"gt_{t}") for t in timeouts]
    stats = tags.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).cast("int").alias("timeout_minutes"), F.col(f"gt_{t}").alias("gaps"))
        for t in timeouts
    ])
    sessions = F.col("firsts") + F.col("null_clients") + F.col("r.gaps")
    return (
        stats.select("requests", "firsts", "null_clients", F.explode(rows).alias("r"))
        .select(
            F.col("r.timeout_minutes").alias("timeout_minutes"),
            sessions.alias("sessions"),
            (F.col("requests") / sessions).alias("mean_events"),
        )
    )


def client_activity(requests: DataFrame, keyed_requests: DataFrame, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """Per client: requests, sessions (30 min), first/last seen, bytes and distinct endpoints."""
    profile = requests.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.try_sum("bytes").alias("total_bytes"),
        F.count_distinct("endpoint").alias("distinct_endpoints"),
    )
    sessions = (
        session_summaries(keyed_requests, 30, dedupe_keys=dedupe_keys)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return profile.join(sessions, "ip", "left").select(
        "ip", "requests", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        "first_seen", "last_seen", "total_bytes", "distinct_endpoints",
    )
