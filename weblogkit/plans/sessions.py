"""Reports over sessions.

Reports that need only bounds, counts or the first/last event use the summary path of
the sessionizer (``session_summaries``), which never builds event lists and never
shuffles request rows. Only reports that return the lists themselves build them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import with_one_row
from ..functions.time import utc_date, utc_hour
from ..operators.sessionize import event_transitions, session_summaries, sessionize, tag_requests
from ..workspace import materialized

HOUR_S = 3600

# Positions of a client's events that one window looks through for paths.
STRETCH = 1000

# The default purchase funnel: a product page, then the cart, then checkout.
FUNNEL_STEPS = ("/products", "/cart", "/checkout")


def duration_seconds(start: str = "session_start", end: str = "session_end"):
    """Seconds from start to end, microseconds kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def session_keys(summaries: DataFrame) -> DataFrame:
    return summaries.select("ip", "session_id")


def session_bounds(summaries: DataFrame) -> DataFrame:
    return summaries.select("ip", "session_id", "session_start", "session_end")


def session_event_count(summaries: DataFrame) -> DataFrame:
    return summaries.select("ip", "session_id", "events_count")


def session_events(sessions: DataFrame) -> DataFrame:
    return sessions.select("ip", "session_id", "events")


def session_preview(keyed_requests: DataFrame, n: int = 5, timeout_minutes: int = 30, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` sessions with the smallest (ip, session_id), with their event lists.

    Every client's sessions are numbered 1, 2, ..., so the first ``n`` sessions belong to
    at most the ``n`` smallest addresses. Those are a top-``n`` over the distinct addresses
    (combined map-side, no sessionizing), and only their requests are sessionized; the
    semi-join broadcasts at most ``n`` addresses.
    """
    clients = keyed_requests.select("ip").distinct().orderBy("ip").limit(n)
    few = keyed_requests.join(F.broadcast(clients), "ip", "left_semi")
    return sessionize(few, timeout_minutes, dedupe_keys=dedupe_keys).orderBy("ip", "session_id").limit(n)


def session_length_histogram(summaries: DataFrame) -> DataFrame:
    """Sessions by request count: exact below 10, then by power of ten (10, 100, ...)."""
    c = F.col("events_count")
    bucket = F.when(c < 10, c).otherwise(F.pow(F.lit(10), F.length(c.cast("string")) - 1).cast("long"))
    return summaries.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events_count").alias("requests")
    )


def _timed(summaries: DataFrame) -> DataFrame:
    return summaries.where(F.col("session_start").isNotNull()).withColumn("duration_s", duration_seconds())


def session_stats_daily(summaries: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, mean and longest duration, bounces and their rate."""
    return (
        _timed(summaries)
        .groupBy(utc_date("session_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("duration_s").alias("mean_duration_s"),
            F.max("duration_s").alias("max_duration_s"),
            F.count_if(F.col("events_count") == 1).alias("bounces"),
        )
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
        .select("day", "sessions", "mean_duration_s", "max_duration_s", "bounces", "bounce_rate")
    )


def approx_session_duration_quantiles(summaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: approximate 50th, 90th and 99th percentile session duration (seconds)."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (
        _timed(summaries)
        .groupBy(utc_date("session_start").alias("day"))
        .agg(q.alias("_q"))
        .select(
            "day",
            F.col("_q")[0].cast("double").alias("p50_s"),
            F.col("_q")[1].cast("double").alias("p90_s"),
            F.col("_q")[2].cast("double").alias("p99_s"),
        )
    )


def sample_sessions(sessions: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample: each session kept with probability ``fraction``.

    The choice is a hash of (seed, ip, session_id), so it does not depend on partitioning
    or row order, and Spark evaluates it on the grouping keys before building event lists.
    """
    scale = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("ip"), F.col("session_id")), F.lit(scale))
    return sessions.where(h < F.lit(int(round(fraction * scale))))


def entry_exit_pages(entry_exit: DataFrame) -> DataFrame:
    """Per session: endpoint of its first and of its last event."""
    return entry_exit.select(
        "ip", "session_id",
        F.col("entry_event.endpoint").alias("entry_endpoint"),
        F.col("exit_event.endpoint").alias("exit_endpoint"),
    )


def entry_page_counts(entry_exit: DataFrame) -> DataFrame:
    """Per entry endpoint: sessions starting there and single-request (bounce) sessions."""
    return entry_exit.groupBy(F.col("entry_event.endpoint").alias("entry_endpoint")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("events_count") == 1).alias("bounces")
    )


def exit_page_counts(entry_exit: DataFrame) -> DataFrame:
    """Per exit endpoint: sessions ending there and single-request (bounce) sessions."""
    return entry_exit.groupBy(F.col("exit_event.endpoint").alias("exit_endpoint")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("events_count") == 1).alias("bounces")
    )


def endpoint_dwell_time(transitions: DataFrame) -> DataFrame:
    """Time on page: per endpoint, seconds from a request to the next one in the same session.

    Only requests followed by another timed request in their session count (the last
    page of a session has no measurable dwell). ``views`` = such requests; mean, median
    (approximate) and total dwell in seconds.
    """
    dwell = (F.unix_micros("to_time") - F.unix_micros("from_time")) / 1e6
    timed = transitions.where(F.col("from_time").isNotNull() & F.col("to_time").isNotNull())
    return timed.groupBy(F.col("from_endpoint").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("views"),
        F.avg(dwell).alias("mean_dwell_s"),
        F.percentile_approx(dwell, 0.5, 10000).cast("double").alias("median_dwell_s"),
        F.sum(dwell).alias("total_dwell_s"),
    )


def page_transitions(transitions: DataFrame) -> DataFrame:
    """Per (from, to) endpoint pair: transitions, and distinct sessions containing it.

    Two-level aggregate (pair and session, then pair) so a popular pair is split over
    many tasks.
    """
    per_session = transitions.groupBy("from_endpoint", "to_endpoint", "ip", "session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy("from_endpoint", "to_endpoint").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def endpoint_paths(positions: DataFrame, length: int = 3) -> DataFrame:
    """Per path of ``length`` consecutive endpoints inside a session: occurrences, sessions and clients.

    Columns ``step1 .. step<length>``, ``occurrences``, ``sessions``, ``clients``. From
    ``event_positions``: a client's events are cut into stretches of ``STRETCH`` positions,
    which spreads a hot client evenly, and a window over each stretch looks ahead for the
    later steps. The first ``length - 1`` events of a stretch are also sent to the one before
    it, so that no path is cut; every other event moves once. A start is a path when the
    event ``length - 1`` positions on exists and lies in the same session.
    """
    if int(length) != length or length < 2:
        raise ValueError(f"length must be an integer of at least 2, got {length!r}")
    steps = [f"step{i + 1}" for i in range(length)]
    size = max(STRETCH, length)
    stretch = F.floor(F.col("position") / F.lit(size))
    shared = (F.col("position") >= size) & (F.col("position") % size < length - 1)
    spread = positions.select(
        "ip", "session_id", F.col("event.endpoint").alias("step1"), "position",
        F.explode(F.when(shared, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))).alias("_stretch"),
    )
    ahead = Window.partitionBy("ip", "_stretch").orderBy("position")
    starts = spread.select(
        "ip", "session_id", "step1", *[F.lead("step1", i).over(ahead).alias(name) for i, name in enumerate(steps) if i],
        F.lead("session_id", length - 1).over(ahead).alias("_last_sid"), (F.col("_stretch") == stretch).alias("_own"),
    )
    paths = starts.where(F.col("_own") & (F.col("session_id") == F.col("_last_sid")))
    per_session = paths.groupBy(*steps, "ip", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy(*steps).agg(
        F.sum("_n").alias("occurrences"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("ip").alias("clients"),
    )


def active_sessions_hourly(summaries: DataFrame) -> DataFrame:
    """Sessions open during each UTC hour (every hour of the span listed) and sessions started.

    A difference array: each session adds +1 at its first hour and -1 after its last, and
    a running sum over the hours gives the open sessions. The per-hour tables have one row
    per hour of the time span, independent of the number of sessions.
    """
    timed = summaries.where(F.col("session_start").isNotNull())
    first = F.unix_seconds(utc_hour("session_start"))
    last = F.unix_seconds(utc_hour("session_end"))
    deltas = timed.select(
        F.explode(F.array(
            F.struct(first.alias("h"), F.lit(1).alias("d"), F.lit(1).alias("s")),
            F.struct((last + HOUR_S).alias("h"), F.lit(-1).alias("d"), F.lit(0).alias("s")),
        )).alias("x")
    ).groupBy(F.col("x.h").alias("h")).agg(F.sum("x.d").alias("delta"), F.sum("x.s").alias("started"))
    span = timed.agg(F.min(first).alias("lo"), F.max(last).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.lit(HOUR_S))).alias("h"))
    running = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hours.join(deltas, "h", "left")
        .withColumn("active", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long"))
        .select(
            F.timestamp_seconds("h").alias("hour"),
            "active",
            F.coalesce("started", F.lit(0)).cast("long").alias("started"),
        )
    )


def under_path(endpoint: str, path: str):
    """True when the endpoint is ``path`` itself or lies below it, with or without a query."""
    e = F.col(endpoint)
    return (e == path) | e.startswith(path.rstrip("/") + "/") | e.startswith(path + "?")


def search_term(endpoint: str = "endpoint", parameter: str = "q"):
    """The site-search term of an endpoint: its ``parameter`` value, URL-decoded (``+`` is a
    space), trimmed and lower-cased; NULL when absent, empty or not validly encoded."""
    raw = F.regexp_extract(F.col(endpoint), rf"[?&]{parameter}=([^&#]*)", 1)
    return F.when(raw != "", F.nullif(F.lower(F.trim(F.try_url_decode(raw))), F.lit("")))


def result_page(endpoint: str = "endpoint", parameter: str = "page"):
    """The result page asked for: 1 without a ``parameter``, NULL when it is not an int."""
    raw = F.regexp_extract(F.col(endpoint), rf"[?&]{parameter}=([0-9]+)", 1)
    return F.when(raw == "", F.lit(1)).otherwise(raw.try_cast("int"))


def site_search_terms(positions: DataFrame, search_path: str = "/search", next_path: str = "/products") -> DataFrame:
    """Per site-search term: searches, clients, sessions, deepest result page, searches of a
    later page, and searches whose next request in the session is a product page.

    Columns ``term, searches, clients, sessions, deepest_page, later_page_searches,
    followed_by_product``; searches without a usable term share the NULL term. From
    ``event_positions``: a search's next request is the event at the next position of the
    same client and session, found by a join on (client, position). Positions are unique,
    so the join spreads a hot client evenly.
    """
    ep = F.col("event.endpoint")
    searches = positions.where(F.split(ep, r"\?", 2).getItem(0) == search_path).select(
        "ip", "session_id", "position",
        search_term("event.endpoint").alias("term"), result_page("event.endpoint").alias("page"),
    )
    following = positions.select(
        "ip", "session_id", (F.col("position") - 1).alias("position"), F.col("event.endpoint").alias("_next")
    )
    joined = searches.join(following, ["ip", "session_id", "position"], "left")
    return joined.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("ip", "session_id").alias("sessions"),
        F.max("page").alias("deepest_page"),
        F.count_if(F.col("page") > 1).alias("later_page_searches"),
        F.count_if(F.coalesce(under_path("_next", next_path), F.lit(False))).alias("followed_by_product"),
    )


def session_funnel(
    keyed_requests: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    timeout_minutes: int = 30,
    dedupe_keys: Sequence[str] | None = None,
) -> DataFrame:
    """How many sessions reach each step of an ordered list of endpoint paths.

    A session reaches step ``k`` when it has a request under step 1's path, then one under
    step 2's path at or after it, and so on up to step ``k`` (other requests may lie in
    between). Requests without a time cannot be ordered and reach no step. Columns:
    ``step`` (from 1), ``step_path``, ``sessions``, ``share_of_sessions`` (of all sessions)
    and ``step_conversion`` (of the sessions that reached the previous step; for step 1,
    of all sessions).

    The earliest qualifying time is chained step by step: one ``groupBy`` per step over
    the step hits, which are first reduced to distinct (client, session, step, time), so
    a long session contributes at most one row per distinct time and never one list.
    The hits -- a small share of all requests -- are written once to the shared
    checkpoint folder, so the rounds do not each sessionize the input again.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    tagged = tag_requests(keyed_requests, timeout_minutes, dedupe_keys=dedupe_keys)
    # Step 0 marks the session itself (one row per session after ``distinct``), so the
    # total comes from the same pass as the hits.
    matched = F.filter(
        F.array(F.lit(0), *[F.when(under_path("endpoint", p), F.lit(i)) for i, p in enumerate(steps, 1)]),
        lambda x: x.isNotNull(),
    )
    t = F.col("timestamp")
    hits = materialized(
        tagged.select("ip", "session_id", t, F.explode(matched).alias("_step"))
        .where((F.col("_step") == 0) | t.isNotNull())
        .select("ip", "session_id", F.when(F.col("_step") > 0, t).alias("_t"), "_step")
        .distinct()
    )
    key = ["ip", "session_id"]
    reached = hits.where(F.col("_step") == 1).groupBy(*key).agg(F.min("_t").alias("_t1"))
    out = reached
    for i in range(2, len(steps) + 1):
        nxt = (
            hits.where(F.col("_step") == i)
            .join(reached, key)
            .where(F.col("_t") >= F.col(f"_t{i - 1}"))
            .groupBy(*key)
            .agg(F.min("_t").alias(f"_t{i}"))
        )
        out = out.join(nxt, key, "left")
        reached = nxt
    counts = out.agg(*[F.count(f"_t{i}").alias(f"_n{i}") for i in range(1, len(steps) + 1)])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("step"),
            F.lit(p).alias("step_path"),
            F.col(f"_n{i}").alias("sessions"),
            (F.col("_n1") if i == 1 else F.col(f"_n{i - 1}")).alias("_prev"),
        )
        for i, p in enumerate(steps, 1)
    ]))
    total = hits.where(F.col("_step") == 0).agg(F.count(F.lit(1)).alias("sessions"))
    return with_one_row(counts, total).select(rows.alias("r"), "sessions").select(
        F.col("r.step").alias("step"),
        F.col("r.step_path").alias("step_path"),
        F.col("r.sessions").alias("sessions"),
        F.try_divide(F.col("r.sessions"), F.col("sessions")).alias("share_of_sessions"),
        F.try_divide(
            F.col("r.sessions"), F.when(F.col("r.step") == 1, F.col("sessions")).otherwise(F.col("r._prev"))
        ).alias("step_conversion"),
    )


__all__ = [
    "active_sessions_hourly",
    "approx_session_duration_quantiles",
    "entry_exit_pages",
    "endpoint_dwell_time",
    "entry_page_counts",
    "exit_page_counts",
    "event_transitions",
    "page_transitions",
    "sample_sessions",
    "session_bounds",
    "session_event_count",
    "session_events",
    "session_funnel",
    "session_keys",
    "session_length_histogram",
    "session_preview",
    "session_stats_daily",
]
