import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import rows
from weblogkit import tables
from weblogkit.cli import main
from weblogkit.operators.parse import parse_lines
from weblogkit.operators.sessionize import sessionize
from weblogkit.plans.job import analyze_landed_lines, analyze_log_folder
from weblogkit.schemas import SESSIONS
from weblogkit.sinks import writers
from weblogkit.sinks.writers import parse_events_json, read_sessions, write_sessions, write_with_fallback
from weblogkit.sources.landing import log_folder_report, read_log_folder

T0 = dt.datetime(2024, 3, 5, 10, 0, 0, 123456)


def odd_sessions(spark):
    events = [(T0, "GET", '/a,"b"\nc', 200), (None, "POST", "/é", 500)]
    data = [("1.2.3.4", 1, T0, T0, 1, events[:1]), ('h,"x"', 2, None, None, 1, events[1:]), ("e", 3, T0, T0, 0, [])]
    return spark.createDataFrame(data, SESSIONS)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_round_trip_keeps_everything(spark, scratch_dir, fmt):
    s = odd_sessions(spark)
    write_sessions(s, os.path.join(scratch_dir, "out"), fmt)
    assert rows(read_sessions(spark, os.path.join(scratch_dir, "out"), fmt)) == rows(s)


def test_csv_round_trip_with_quotes_and_line_breaks(spark, scratch_dir):
    s = odd_sessions(spark)
    out = os.path.join(scratch_dir, "out")
    write_sessions(s, out, "csv")
    back = read_sessions(spark, out, "csv").select(
        "ip", "session_id", "session_start", "session_end", "events_count", parse_events_json().alias("events"))
    assert rows(back) == rows(s)


def test_text_summary_format(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    write_sessions(odd_sessions(spark), out, "text")
    got = {r.session_id: (r.ip, r.session_start, r.session_end) for r in read_sessions(spark, out, "text").collect()}
    assert got[1] == ("1.2.3.4", "2024-03-05 10:00:00.1", "2024-03-05 10:00:00.1")
    assert got[2] == ('h,"x"', None, None)
    parts = [os.path.join(f"{out}_text", f) for f in sorted(os.listdir(f"{out}_text")) if f.startswith("part-")]
    texts = [open(p).read() for p in parts]
    assert all(t.startswith("ip,session_id,session_start,session_end,events_count") for t in texts)
    assert '"h,""x""",2,null,null,1' in "".join(texts)


def test_fallback_skips_a_failing_format(spark, scratch_dir, monkeypatch):
    real = writers.write_sessions

    def failing_parquet(df, path, fmt="parquet"):
        if fmt == "parquet":
            raise OSError("storage refused the write")  # made-up failure for the test
        return real(df, path, fmt)

    monkeypatch.setattr(writers, "write_sessions", failing_parquet)
    r = write_with_fallback(odd_sessions(spark), os.path.join(scratch_dir, "out")).collect()[0]
    assert (r.format, r.path, r.sessions) == ("json", os.path.join(scratch_dir, "out_json"), 3)


def test_fallback_fails_when_every_format_fails(spark, scratch_dir, monkeypatch):
    def refuse(df, path, fmt="parquet"):
        raise OSError("storage refused the write")  # made-up failure for the test

    monkeypatch.setattr(writers, "write_sessions", refuse)
    with pytest.raises(RuntimeError):
        write_with_fallback(odd_sessions(spark), os.path.join(scratch_dir, "out"))


def _plain(spark, out, fmt):
    """(ip, session id) of everything that Spark finds at a format's path, without the library's reader."""
    reader = {"parquet": spark.read.parquet, "json": spark.read.json}.get(fmt, spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv)
    return sorted((r.ip, int(r.session_id)) for r in reader(writers.output_path(out, fmt)).collect())


@pytest.mark.parametrize("fmt", writers.FORMATS)
def test_each_write_replaces_the_last(spark, scratch_dir, fmt):
    out = os.path.join(scratch_dir, "out")
    write_sessions(odd_sessions(spark).repartition(3), out, fmt)
    stopped = odd_sessions(spark).withColumn(
        "events_count", F.when(F.col("session_id") == 2, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("events_count"))
    )
    with pytest.raises(Exception):
        write_sessions(stopped, out, fmt)
    assert len(_plain(spark, out, fmt)) == 3
    new = odd_sessions(spark).where("session_id = 1")
    assert write_sessions(new, out, fmt) == writers.output_path(out, fmt)
    assert _plain(spark, out, fmt) == [("1.2.3.4", 1)]
    # The earlier output is kept beside the path, the stopped attempt is not.
    beside = sorted(os.listdir(scratch_dir))
    assert [".replaced-" in name for name in beside] == [True, False] and beside[0].startswith("_out")


def test_other_files_at_the_path_are_left_alone(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    _write(os.path.join(out, "letter.txt"), "made-up text that no job wrote")
    with pytest.raises(FileExistsError):
        write_sessions(odd_sessions(spark), out)
    assert os.listdir(scratch_dir) == ["out"] and os.listdir(out) == ["letter.txt"]


def test_folder_report_and_skipped_files(spark, scratch_dir, capsys):
    root, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _write(os.path.join(root, "a.log"), LINE.format(n=1, m=0) + "\r\n\n" + LINE.format(n=1, m=1))
    for name in ["empty.TXT", "_part.log", ".hidden.log", "notes.md", "sub/b.log"]:
        _write(os.path.join(root, name), "")
    with open(os.path.join(root, "bad.csv"), "wb") as f:
        f.write(LINE.format(n=2, m=0).encode() + b"\n\xff\n")
    size = {n: os.path.getsize(os.path.join(root, n)) for n in ("a.log", "bad.csv")}
    assert sorted(map(tuple, log_folder_report(spark, root).collect())) == [
        ("a.log", size["a.log"], 3, "ok"), ("bad.csv", size["bad.csv"], 0, "undecodable"), ("empty.TXT", 0, 0, "empty")]
    report = analyze_log_folder(spark, root, out, on_bad_encoding="skip_file", fmt="csv")
    assert (report.lines_read, report.requests_parsed, report.sessions, report.output_format, report.output_path) == (3, 2, 1, "csv", out + "_csv")
    assert main(["analyze", root, out, "--format", "json", "--bad-encoding", "skip_file"]) == 0
    said = capsys.readouterr().out
    assert f"{out}_json (json)" in said and "bad.csv" in said and "undecodable (skipped)" in said
    assert len(_plain(spark, out, "json")) == 1


def test_job_stops_on_bad_input_and_keeps_earlier_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    write_sessions(odd_sessions(spark), out)
    junk = spark.createDataFrame([("a.log", 1, "junk"), ("a.md", 1, "x")], "file_path string, line_no bigint, value string")
    report = analyze_landed_lines(junk, out)
    assert (report.status, report.written) == ("bad_format", False)
    empty = spark.createDataFrame([("notes.md", 1, "x")], "file_path string, line_no bigint, value string")
    assert analyze_landed_lines(empty, out).status == "no_lines"
    assert read_sessions(spark, out).count() == 3


def test_job_on_table_counts_and_preview(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "out")
    report = analyze_landed_lines(tables.access_lines(spark, d), out)
    expected = sessionize(tables.keyed_requests(spark, d), 30, dedupe_keys=tables.LINE_KEY)
    assert report.sessions == expected.count() == read_sessions(spark, out).count()
    assert [(r.ip, r.session_id) for r in report.preview] == [
        (r.ip, r.session_id) for r in expected.orderBy("ip", "session_id").limit(5).collect()]
    assert report.lines_read >= report.requests_parsed >= report.sessions


LINE = '10.0.0.{n} - - [05/Mar/2024:10:{m:02d}:00 +0000] "GET /p{n} HTTP/1.1" 200 5'


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


def test_folder_source_selects_files_and_sessions_span_them(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    for i, name in enumerate(["a.log", "b.CSV", "c.txt", "d.data"]):
        _write(os.path.join(root, name), LINE.format(n=1, m=i * 10) + "\r\n")
    for name in ["notes.md", "a.log.1", "sub/e.log", "_tmp.log", ".hidden.log"]:
        _write(os.path.join(root, name), LINE.format(n=2, m=0) + "\n")
    _write(os.path.join(root, "bad.log"), LINE.format(n=3, m=0) + "\n")
    with open(os.path.join(root, "bad.log"), "ab") as f:
        f.write(b"\xff\xfe broken\n")
    lines = read_log_folder(spark, root)
    assert sorted(r.file_path for r in lines.select("file_path").distinct().collect()) == [
        "a.log", "b.CSV", "bad.log", "c.txt", "d.data"]
    assert lines.count() == 6  # the line with undecodable bytes too
    assert read_log_folder(spark, root, on_bad_encoding="skip_file").where("file_path = 'bad.log'").count() == 0
    out = os.path.join(scratch_dir, "out")
    report = analyze_log_folder(spark, root, out)
    got = {(r.ip, r.session_id): r.events_count for r in read_sessions(spark, out).collect()}
    assert got == {("10.0.0.1", 1): 4, ("10.0.0.3", 1): 1}
    assert report.lines_read == 6
    with pytest.raises(ValueError):
        analyze_log_folder(spark, root, os.path.join(root, "inside"))


def test_command_line(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    _write(os.path.join(root, "a.log"), LINE.format(n=1, m=0) + "\n")
    assert main(["analyze", root, os.path.join(scratch_dir, "out"), "--timeout", "30"]) == 0


def test_folder_keeps_lines_with_undecodable_bytes_as_a_line_table_does(spark, scratch_dir):
    # Made-up lines; the second has a byte that is not UTF-8 in its agent text.
    good, bad = LINE.format(n=1, m=0), LINE.format(n=2, m=0) + ' "-" "agent'
    root = os.path.join(scratch_dir, "landing")
    os.makedirs(root)
    with open(os.path.join(root, "a.log"), "wb") as f:
        f.write(good.encode() + b"\n" + bad.encode() + b'\xff"\n')
    table = spark.createDataFrame([("a.log", 1, good), ("a.log", 2, bad + '�"')], "file_path string, line_no bigint, value string")
    assert rows(parse_lines(read_log_folder(spark, root)).drop("line_no")) == rows(parse_lines(table).drop("line_no"))
    assert analyze_log_folder(spark, root, os.path.join(scratch_dir, "out")).requests_parsed == 2
    assert analyze_log_folder(spark, root, os.path.join(scratch_dir, "out2"), on_bad_encoding="skip_file").status == "no_lines"


def test_text_summary_is_utc_while_clocks_are_set_back(spark, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        one = spark.sql("SELECT 'a' AS ip, 1L AS session_id, timestamp_seconds(1730615400) AS session_start, "
                        "timestamp_seconds(1730615400) AS session_end, 1L AS events_count")
        write_sessions(one, os.path.join(scratch_dir, "out"), "text")
        got = read_sessions(spark, os.path.join(scratch_dir, "out"), "text").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.session_start == "2024-11-03 06:30:00.0"
