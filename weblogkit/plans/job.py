"""The whole batch job: landed log files to validated, counted and saved sessions.

Steps:

1. select the eligible files and read their lines (a line table or a log directory);
2. check the input before anything is written: ``no_lines`` or ``bad_format`` stop the
   job and leave earlier output untouched;
3. parse and sessionize, and write the sessions in the chosen format, or in the first that works,
   replacing earlier output;
4. report lines read, requests parsed and sessions written, a five-session preview and, for a
   folder, each file's size, lines and state.

Rerunning after a stop is safe: a stopped attempt is never visible at the output path, and a
completed run leaves exactly its own sessions there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from ..operators.parse import parse_lines
from ..operators.sessionize import session_preview, sessionize
from ..sinks.writers import FORMATS, read_sessions, write_in_first_format
from ..sources.landing import LINE_KEY, landed_lines, log_folder_report, read_log_folder
from .lines import input_status, status_of_lines


@dataclass
class RunReport:
    """What one run of the job did."""

    status: str
    lines_read: int
    requests_parsed: int
    sessions: int = 0
    output_path: str | None = None
    output_format: str | None = None
    preview: list[Row] = field(default_factory=list)
    #: One row for each file of the folder (``log_folder_report``); None for a line table.
    files: DataFrame | None = None

    @property
    def written(self) -> bool:
        return self.output_path is not None


def _check_output(input_path: str | None, output_path: str) -> None:
    if input_path and output_path.rstrip("/").startswith(input_path.rstrip("/") + "/"):
        raise ValueError("the output path must not lie inside the input folder")


def _run(check_frame: DataFrame, lines: DataFrame, output_path: str, timeout_minutes: int,
         dedupe_keys: list[str] | None, preview_rows: int, fmt: str | None) -> RunReport:
    """Check, then write; ``check_frame`` is the one-row input status, ``lines`` the lines."""
    check = check_frame.collect()[0]
    if check.status != "ok":
        return RunReport(check.status, check.lines, check.parsed)
    sessions = sessionize(parse_lines(lines), timeout_minutes, dedupe_keys=dedupe_keys)
    used, path = write_in_first_format(sessions, output_path, (fmt,) if fmt else FORMATS)
    written = read_sessions(lines.sparkSession, output_path, used)
    preview = session_preview(written, preview_rows).collect()
    return RunReport("ok", check.lines, check.parsed, written.count(), path, used, preview)


def analyze_landed_lines(
    access_lines: DataFrame, output_path: str, timeout_minutes: int = 30, preview_rows: int = 5, fmt: str | None = None,
) -> RunReport:
    """The job over a line table ``(file_path, line_no, value)``; repeated lines count once.

    The sessionizer drops repeated lines on its own shuffle, so only the check pays for
    a distinct count of the lines.
    """
    return _run(
        input_status(access_lines), landed_lines(access_lines, dedupe=False), output_path,
        timeout_minutes, LINE_KEY, preview_rows, fmt,
    )


def analyze_log_folder(
    spark: SparkSession, input_path: str, output_path: str, timeout_minutes: int = 30, preview_rows: int = 5,
    on_bad_encoding: str = "replace", fmt: str | None = None,
) -> RunReport:
    """The job over a directory of log files (the command-line entry point)."""
    _check_output(input_path, output_path)
    lines = read_log_folder(spark, input_path, on_bad_encoding)
    report = _run(status_of_lines(lines), lines, output_path, timeout_minutes, None, preview_rows, fmt)
    report.files = log_folder_report(spark, input_path)
    return report


def format_report(report: RunReport) -> str:
    """Human-readable run report, preview included, values untruncated."""
    out = [
        f"status: {report.status}",
        f"lines read: {report.lines_read}",
        f"requests parsed: {report.requests_parsed}",
    ]
    if report.written:
        out.append(f"sessions written: {report.sessions} -> {report.output_path} ({report.output_format})")
        out.append("preview:")
        out.extend(f"  {r.ip} #{r.session_id} {r.session_start} .. {r.session_end} ({r.events_count} requests)"
                   for r in report.preview)
    else:
        out.append("nothing written")
    return "\n".join(out)
