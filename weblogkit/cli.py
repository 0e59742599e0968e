"""Command line: ``analyze INPUT OUTPUT [--timeout MINUTES] [--format FORMAT] [--table]``.

``INPUT`` is a directory of log files, or with ``--table`` a Parquet line table
``(file_path, line_no, value)``. Sessions replace earlier output at ``OUTPUT`` (with ``_json``, ``_csv`` or
``_text`` appended for those formats). Without a format, Parquet, JSON, CSV and text are tried in
that order. The report names every file of a directory with its size and lines.

Run as ``python -m weblogkit ...`` locally, or on a cluster with
``spark-submit --py-files weblogkit.zip weblogkit/cli.py analyze ...``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from weblogkit.plans.job import analyze_landed_lines, analyze_log_folder, format_report
from weblogkit.sinks.writers import FORMATS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="weblogkit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("analyze", help="sessionize landed access logs and save the sessions")
    run.add_argument("input")
    run.add_argument("output")
    run.add_argument("--timeout", type=int, default=30, help="inactivity timeout in minutes")
    run.add_argument("--table", action="store_true", help="INPUT is a Parquet line table")
    run.add_argument("--bad-encoding", choices=["replace", "drop_line", "skip_file"], default="replace",
                     help="what to do about bytes that are not UTF-8 in log files")
    run.add_argument("--format", choices=FORMATS, help="output format; by default the first that works")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("weblogkit-analyze").getOrCreate()
    if args.table:
        report = analyze_landed_lines(spark.read.parquet(args.input), args.output, args.timeout, fmt=args.format)
    else:
        report = analyze_log_folder(
            spark, args.input, args.output, args.timeout, on_bad_encoding=args.bad_encoding, fmt=args.format
        )
    print(format_report(report))
    if report.files is not None:
        for file in report.files.orderBy("file_name").toLocalIterator():
            skipped = " (skipped)" if file.state == "undecodable" and args.bad_encoding == "skip_file" else ""
            print(f"{file.file_name}: {file.byte_size} bytes, {file.line_count} lines, {file.state}{skipped}")
    return 0 if report.written else 2


if __name__ == "__main__":
    sys.exit(main())
