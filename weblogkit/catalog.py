"""Jobs over a folder of landing tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler calls. Each loads the tables it needs from
``tables_dir`` (see ``weblogkit.tables``) and composes the DataFrame operators of
``weblogkit.operators`` and ``weblogkit.plans``; nothing is collected to the driver.
Jobs that write output use a fresh folder under the cluster's shared checkpoint folder
(``weblogkit.workspace``) and return what they read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .functions.frames import with_one_row
from .operators import graph as G
from .operators.parse import parse_lines
from .operators.sessionize import event_positions, event_transitions, session_count, session_summaries, sessionize
from .plans import archive as AR
from .plans import audience as A
from .plans import backtest as BT
from .plans import bans as B
from .plans import campaigns as C
from .plans import completeness as DC
from .plans import job as J
from .plans import latency as LT
from .plans import lines as L
from .plans import models as M
from .plans import pseudonyms as P
from .plans import recommend as RC
from .plans import records as R
from .plans import renumbering as N
from .plans import servers as SV
from .plans import sessions as S
from .plans import store as ST
from .plans import traffic as T
from .schemas import SESSIONS
from .sinks import writers as W
from .sources.landing import LINE_KEY, landed_lines
from .workspace import materialized, run_dir

TIMEOUT = 30


def _keyed(spark: SparkSession, d: str) -> DataFrame:
    return tables.keyed_requests(spark, d)


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return tables.requests(spark, d).select("ip", "timestamp", "method", "endpoint", "protocol", "status", "bytes")


def _summaries(spark: SparkSession, d: str, **kw) -> DataFrame:
    return session_summaries(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY, **kw)


def _sessions(spark: SparkSession, d: str) -> DataFrame:
    return sessionize(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY)


# ---- landed lines -------------------------------------------------------------------------

def log_file_select(spark: SparkSession, d: str) -> DataFrame:
    return L.log_file_select(tables.access_lines(spark, d))


def log_line_scan(spark: SparkSession, d: str) -> DataFrame:
    return L.log_line_scan(tables.access_lines(spark, d))


def log_union(spark: SparkSession, d: str) -> DataFrame:
    return L.log_union(tables.access_lines(spark, d))


def log_scan_tolerant(spark: SparkSession, d: str) -> DataFrame:
    return L.log_scan_tolerant(tables.access_lines(spark, d))


def clf_filter(spark: SparkSession, d: str) -> DataFrame:
    return L.matching_lines(tables.access_lines(spark, d))


def clf_extract(spark: SparkSession, d: str) -> DataFrame:
    return L.extracted_fields(tables.access_lines(spark, d))


def clf_numeric_cast(spark: SparkSession, d: str) -> DataFrame:
    return L.numeric_fields(tables.access_lines(spark, d))


def strip_brackets(spark: SparkSession, d: str) -> DataFrame:
    return L.bracket_free_time(tables.access_lines(spark, d))


def clf_timestamp(spark: SparkSession, d: str) -> DataFrame:
    return L.parsed_times(tables.access_lines(spark, d))


def parse_rejects(spark: SparkSession, d: str) -> DataFrame:
    return L.quarantine_rejects(tables.access_lines(spark, d), run_dir(spark, "quarantine"))


def parse_quality_by_file(spark: SparkSession, d: str) -> DataFrame:
    return L.parse_quality_by_file(tables.access_lines(spark, d))


def log_file_stats(spark: SparkSession, d: str) -> DataFrame:
    return L.log_file_stats(tables.access_lines(spark, d), tables.log_files(spark, d))


def file_manifest_reconcile(spark: SparkSession, d: str) -> DataFrame:
    return L.file_manifest_reconcile(tables.access_lines(spark, d), tables.log_files(spark, d))


def repeated_line_report(spark: SparkSession, d: str) -> DataFrame:
    return L.repeated_line_report(tables.access_lines(spark, d))


def server_traffic(spark: SparkSession, d: str) -> DataFrame:
    return L.server_traffic(tables.access_lines(spark, d), tables.log_files(spark, d))


def referrer_traffic(spark: SparkSession, d: str) -> DataFrame:
    """Requests and distinct clients per referrer of the combined-format lines."""
    return A.referrer_traffic(tables.access_lines(spark, d))


def agent_families(spark: SparkSession, d: str) -> DataFrame:
    """Requests and distinct clients per user-agent family, from the logs and the edge feed."""
    return A.agent_families(tables.access_lines(spark, d), tables.request_records(spark, d))


def not_found_links(spark: SparkSession, d: str) -> DataFrame:
    """Requests and distinct clients per endpoint answering 404 and per referrer."""
    return A.not_found_links(tables.access_lines(spark, d))


def input_status(spark: SparkSession, d: str) -> DataFrame:
    return L.input_status(tables.access_lines(spark, d))


# ---- parsed requests ----------------------------------------------------------------------

def parse_access_log(spark: SparkSession, d: str) -> DataFrame:
    return _requests(spark, d)


def prev_request_time(spark: SparkSession, d: str) -> DataFrame:
    return T.request_tags(_keyed(spark, d), TIMEOUT, LINE_KEY).select("ip", "timestamp", "prev_time")


def gap_minutes(spark: SparkSession, d: str) -> DataFrame:
    return T.request_tags(_keyed(spark, d), TIMEOUT, LINE_KEY).select("ip", "timestamp", "gap_minutes")


def session_boundary(spark: SparkSession, d: str) -> DataFrame:
    return T.request_tags(_keyed(spark, d), TIMEOUT, LINE_KEY).select("ip", "timestamp", "new_session")


def session_number(spark: SparkSession, d: str) -> DataFrame:
    return T.request_tags(_keyed(spark, d), TIMEOUT, LINE_KEY).select("ip", "timestamp", "session_id")


def event_struct(spark: SparkSession, d: str) -> DataFrame:
    return T.request_events(_requests(spark, d))


def hourly_traffic(spark: SparkSession, d: str) -> DataFrame:
    return T.hourly_traffic(_requests(spark, d))


def status_daily(spark: SparkSession, d: str) -> DataFrame:
    return T.status_daily(_requests(spark, d))


def error_rate_by_endpoint(spark: SparkSession, d: str) -> DataFrame:
    return T.error_rate_by_endpoint(_requests(spark, d))


def error_spikes_hourly(spark: SparkSession, d: str) -> DataFrame:
    return T.error_spikes_hourly(_requests(spark, d))


def client_status_profile(spark: SparkSession, d: str) -> DataFrame:
    return T.client_status_profile(_requests(spark, d))


def endpoint_bandwidth(spark: SparkSession, d: str) -> DataFrame:
    return T.endpoint_bandwidth(_requests(spark, d))


def client_network_traffic(spark: SparkSession, d: str) -> DataFrame:
    return T.client_network_traffic(_requests(spark, d))


def client_daily_rollup(spark: SparkSession, d: str) -> DataFrame:
    return T.client_daily_rollup(_requests(spark, d), _summaries(spark, d))


def client_peak_rate(spark: SparkSession, d: str) -> DataFrame:
    return T.client_peak_rate(_requests(spark, d))


def top_clients(spark: SparkSession, d: str) -> DataFrame:
    return T.top_clients(_requests(spark, d), 20)


def top_endpoints(spark: SparkSession, d: str) -> DataFrame:
    return T.top_endpoints(_requests(spark, d), 50)


def new_vs_returning_daily(spark: SparkSession, d: str) -> DataFrame:
    return T.new_vs_returning_daily(_requests(spark, d))


def rolling_active_clients(spark: SparkSession, d: str) -> DataFrame:
    return T.rolling_active_clients(_requests(spark, d))


def weekly_retention(spark: SparkSession, d: str) -> DataFrame:
    return T.weekly_retention(_requests(spark, d))


def labelled_bot_traffic_daily(spark: SparkSession, d: str) -> DataFrame:
    return T.labelled_bot_traffic_daily(_requests(spark, d), tables.client_labels(spark, d))


def approx_distinct_clients_daily(spark: SparkSession, d: str) -> DataFrame:
    return T.approx_distinct_clients_daily(_requests(spark, d))


def approx_top_endpoints(spark: SparkSession, d: str) -> DataFrame:
    return T.approx_top_endpoints(_requests(spark, d))


def session_gap_histogram(spark: SparkSession, d: str) -> DataFrame:
    return T.session_gap_histogram(_keyed(spark, d), LINE_KEY)


def sessionize_timeout_sweep(spark: SparkSession, d: str) -> DataFrame:
    return T.sessionize_timeout_sweep(_keyed(spark, d), dedupe_keys=LINE_KEY)


def client_activity(spark: SparkSession, d: str) -> DataFrame:
    return T.client_activity(_requests(spark, d), _keyed(spark, d), LINE_KEY)


# ---- sessions -----------------------------------------------------------------------------

def sessionize_logs(spark: SparkSession, d: str) -> DataFrame:
    """Sessions of the landed logs at 30 minutes, with event lists."""
    return _sessions(spark, d)


def session_keys(spark: SparkSession, d: str) -> DataFrame:
    return S.session_keys(_summaries(spark, d))


def session_bounds(spark: SparkSession, d: str) -> DataFrame:
    return S.session_bounds(_summaries(spark, d))


def session_event_count(spark: SparkSession, d: str) -> DataFrame:
    return S.session_event_count(_summaries(spark, d))


def session_events(spark: SparkSession, d: str) -> DataFrame:
    return S.session_events(_sessions(spark, d))


def session_preview(spark: SparkSession, d: str) -> DataFrame:
    return S.session_preview(_keyed(spark, d), 5, TIMEOUT, LINE_KEY)


def session_length_histogram(spark: SparkSession, d: str) -> DataFrame:
    return S.session_length_histogram(_summaries(spark, d))


def session_stats_daily(spark: SparkSession, d: str) -> DataFrame:
    return S.session_stats_daily(_summaries(spark, d))


def approx_session_duration_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return S.approx_session_duration_quantiles(_summaries(spark, d))


def sample_sessions(spark: SparkSession, d: str) -> DataFrame:
    return S.sample_sessions(_sessions(spark, d), 0.01, seed=17)


def entry_exit_pages(spark: SparkSession, d: str) -> DataFrame:
    return S.entry_exit_pages(_summaries(spark, d, with_entry_exit=True))


def entry_page_counts(spark: SparkSession, d: str) -> DataFrame:
    return S.entry_page_counts(_summaries(spark, d, with_entry_exit=True))


def exit_page_counts(spark: SparkSession, d: str) -> DataFrame:
    """Sessions ending on each endpoint, and how many of those were single requests."""
    return S.exit_page_counts(_summaries(spark, d, with_entry_exit=True))


def session_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Sessions reaching a product page, then the cart, then checkout, at 30 minutes."""
    return S.session_funnel(_keyed(spark, d), S.FUNNEL_STEPS, TIMEOUT, LINE_KEY)


def endpoint_dwell_time(spark: SparkSession, d: str) -> DataFrame:
    """Time on page per endpoint, from consecutive requests within 30-minute sessions."""
    return S.endpoint_dwell_time(event_transitions(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY))


def page_transitions(spark: SparkSession, d: str) -> DataFrame:
    return S.page_transitions(event_transitions(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY))


def path_triples(spark: SparkSession, d: str) -> DataFrame:
    """Three-step endpoint paths inside 30-minute sessions, with occurrences, sessions and clients."""
    return S.endpoint_paths(event_positions(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY), 3)


def site_search_terms(spark: SparkSession, d: str) -> DataFrame:
    """Site-search terms with their searches, clients, sessions, result depth and product follow-through."""
    return S.site_search_terms(event_positions(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY))


def active_sessions_hourly(spark: SparkSession, d: str) -> DataFrame:
    return S.active_sessions_hourly(_summaries(spark, d))


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """One row: lines read, requests parsed and sessions, from two scans of the lines."""
    counts = L.input_status(tables.access_lines(spark, d)).select(
        F.col("lines").alias("lines_read"), F.col("parsed").alias("requests_parsed")
    )
    keyed = parse_lines(landed_lines(tables.access_lines(spark, d), dedupe=False))
    sessions = session_count(keyed)
    return with_one_row(counts, sessions).select("lines_read", "requests_parsed", "sessions")


def request_archive_load(spark: SparkSession, d: str) -> DataFrame:
    """Load the landed lines into a fresh day-partitioned request archive and return it."""
    root = run_dir(spark, "request-archive")
    AR.load_archive(tables.access_lines(spark, d), root)
    return AR.read_archive(spark, root)


def server_silences(spark: SparkSession, d: str) -> DataFrame:
    """Ten minutes or more without a request on one server while the others had at least 50."""
    return SV.server_silences(AR.archive_rows(tables.access_lines(spark, d)), tables.log_files(spark, d))


def day_completeness(spark: SparkSession, d: str) -> DataFrame:
    return DC.day_completeness(tables.requests(spark, d), tables.log_files(spark, d))


def pseudonymize_logs(spark: SparkSession, d: str, key: bytes | None = None) -> DataFrame:
    """Write the parsed lines as a log to share and return them; without a key, pseudonyms hold for this run only."""
    lines = P.pseudonymized_lines(tables.access_lines(spark, d), key or secrets.token_bytes(32))
    P.write_shared_log(lines, run_dir(spark, "shared-log") + "/log")
    return lines


def session_id_map(spark: SparkSession, d: str, landed_before: str = "2024-03-15") -> DataFrame:
    """Session ids of a run over the files landed before a UTC date, and those of a run over all files."""
    keyed = _keyed(spark, d)
    cutoff = F.lit(f"{landed_before} 00:00:00+00:00").cast("timestamp")
    landed = tables.log_files(spark, d).where(F.col("landed_at") < cutoff).select("file_path")
    earlier = session_summaries(keyed.join(landed, "file_path", "left_semi"), TIMEOUT, dedupe_keys=LINE_KEY)
    return N.session_id_map(earlier, session_summaries(keyed, TIMEOUT, dedupe_keys=LINE_KEY))


def client_bans(spark: SparkSession, d: str) -> DataFrame:
    """Bans that five failed requests within ten minutes would have caused, and what each would have blocked."""
    return B.client_bans(_requests(spark, d))


def campaign_attribution(spark: SparkSession, d: str) -> DataFrame:
    """Touches of each campaign link and the checkouts within seven days that followed it last."""
    return C.campaign_attribution(_requests(spark, d))


# ---- edge feed ----------------------------------------------------------------------------

def dedup_request_records(spark: SparkSession, d: str) -> DataFrame:
    return R.dedup_request_records(tables.request_records(spark, d))


def late_request_records(spark: SparkSession, d: str) -> DataFrame:
    return R.late_request_records(tables.request_records(spark, d))


def endpoint_latency(spark: SparkSession, d: str) -> DataFrame:
    return LT.endpoint_latency(tables.request_records(spark, d), tables.request_timings(spark, d))


def server_concurrency_hourly(spark: SparkSession, d: str) -> DataFrame:
    return SV.server_concurrency_hourly(LT.timed_records(tables.request_records(spark, d), tables.request_timings(spark, d)))


def client_latency(spark: SparkSession, d: str) -> DataFrame:
    return LT.client_latency(tables.request_records(spark, d), tables.request_timings(spark, d))


def sessionize_records(spark: SparkSession, d: str) -> DataFrame:
    return R.sessionize_records(tables.request_records(spark, d), TIMEOUT)


def sessionize_combined_sources(spark: SparkSession, d: str) -> DataFrame:
    return R.sessionize_combined_sources(_keyed(spark, d), tables.request_records(spark, d), TIMEOUT)


# ---- the whole job and its sinks ----------------------------------------------------------

def _fresh_output(spark: SparkSession, name: str) -> str:
    return run_dir(spark, name) + "/sessions"


def analyze_logs(spark: SparkSession, d: str) -> DataFrame:
    """Run the whole job on the landed lines and return the saved sessions (empty if stopped)."""
    out = _fresh_output(spark, "analyze-logs")
    report = J.analyze_landed_lines(tables.access_lines(spark, d), out, TIMEOUT)
    if not report.written:
        return spark.createDataFrame([], SESSIONS)
    return W.read_sessions(spark, out, report.output_format)


def _sink(spark: SparkSession, d: str, fmt: str) -> DataFrame:
    out = _fresh_output(spark, f"sink-{fmt}")
    W.write_sessions(_sessions(spark, d), out, fmt)
    return W.read_sessions(spark, out, fmt)


def sink_parquet(spark: SparkSession, d: str) -> DataFrame:
    return _sink(spark, d, "parquet")


def sink_json(spark: SparkSession, d: str) -> DataFrame:
    return _sink(spark, d, "json")


def sink_csv(spark: SparkSession, d: str) -> DataFrame:
    return _sink(spark, d, "csv")


def sink_summary_text(spark: SparkSession, d: str) -> DataFrame:
    return _sink(spark, d, "text")


def sink_fallback(spark: SparkSession, d: str) -> DataFrame:
    return W.write_with_fallback(_sessions(spark, d), _fresh_output(spark, "sink-fallback"))


# ---- the session store --------------------------------------------------------------------

def session_store_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Merge the landed logs into the stored sessions, commit a new version, return it."""
    root = run_dir(spark, "session-store")
    ST.upsert_store(tables.session_store(spark, d), _keyed(spark, d), root, TIMEOUT)
    return ST.read_store(spark, root)


def session_store_validate(spark: SparkSession, d: str) -> DataFrame:
    return ST.session_store_validate(tables.session_store(spark, d), TIMEOUT)


def incremental_landing_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Fold the landed files in three runs, by landing time, into a fresh session table."""


    root = run_dir(spark, "landing-ingest")
    files = tables.log_files(spark, d)
    bounds = files.agg(
        F.percentile_approx("landed_at", [1 / 3, 2 / 3]).alias("q"), F.max("landed_at").alias("last")
    ).collect()[0]
    for cutoff in [*(bounds.q or []), bounds.last]:
        if cutoff is not None:
            ST.ingest_landed_files(tables.access_lines(spark, d), files, root, cutoff, TIMEOUT)
    return ST.read_store(spark, root)


# ---- the click-path graph -----------------------------------------------------------------

def _click_graph(spark: SparkSession, d: str):
    return G.click_graph(event_transitions(_keyed(spark, d), TIMEOUT, dedupe_keys=LINE_KEY), _requests(spark, d))


def endpoint_pagerank(spark: SparkSession, d: str) -> DataFrame:
    """PageRank (damping 0.85) of endpoints on the click-path graph of 30-minute sessions."""
    nodes, edges = _click_graph(spark, d)
    return G.pagerank(nodes, edges).withColumnRenamed("node", "endpoint")


def endpoint_components(spark: SparkSession, d: str) -> DataFrame:
    """Connected components of endpoints, each labelled by its smallest endpoint."""
    nodes, edges = _click_graph(spark, d)
    return G.connected_components(nodes, edges).withColumnRenamed("node", "endpoint")


# ---- behavioural models -------------------------------------------------------------------

def _client_features(spark: SparkSession, d: str) -> DataFrame:
    return materialized(M.client_features(_requests(spark, d), _keyed(spark, d), LINE_KEY))


def client_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Clients clustered by behaviour (k-means, k=4) and named browser, crawler, probe or scanner."""
    return M.client_clusters(_client_features(spark, d))


def bot_client_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Bot probability of every client, learned from the labelled clients."""
    return M.bot_client_classifier(_client_features(spark, d), tables.request_records(spark, d), tables.client_labels(spark, d))


def session_anomaly_scores(spark: SparkSession, d: str) -> DataFrame:
    """How unusual each 30-minute session is (largest robust z-score of its features)."""
    return M.session_anomaly_scores(materialized(M.session_features(_keyed(spark, d), TIMEOUT, LINE_KEY)))


def hourly_traffic_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Requests per hour for the week after the last observed hour."""
    return M.hourly_traffic_forecast(materialized(M.hourly_counts(_requests(spark, d))))


def bot_classifier_backtest(spark: SparkSession, d: str) -> DataFrame:
    """How well the bot classifier would have judged newly labelled clients at three earlier dates."""
    return BT.bot_classifier_backtest(_requests(spark, d), tables.label_history(spark, d))


def _product_views(spark: SparkSession, d: str) -> DataFrame:
    return RC.product_views(_requests(spark, d), tables.client_labels(spark, d))


def product_recommendations(spark: SparkSession, d: str) -> DataFrame:
    """Ten products for every client, learned from product page views."""
    return RC.recommend(_product_views(spark, d))


def product_recommendation_quality(spark: SparkSession, d: str) -> DataFrame:
    """How often held-out views are among a client's ten recommendations, and among the ten most viewed products."""
    return RC.hit_rates(_product_views(spark, d))
