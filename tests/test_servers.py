"""Server load and silences on small hand-worked inputs."""

import datetime

from weblogkit.plans.servers import server_concurrency_hourly, server_silences

T0 = datetime.datetime(2024, 3, 5, 10, tzinfo=datetime.timezone.utc)


def at(seconds):
    return None if seconds is None else T0 + datetime.timedelta(seconds=seconds)


def plain(*row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v for v in row)


def test_work_is_counted_hour_by_hour(spark):
    # Two overlap at 10 s; one ends as another starts; one runs from 10:59:59 until 12:00:00 exactly.
    told = [(0, 20_000), (10, 5_000), (20, 1_000), (3599, 3_601_000), (30, 0), (40, None), (None, 9_000)]
    records = spark.createDataFrame([(at(s), ms) for s, ms in told], "timestamp timestamp, upstream_ms bigint")
    assert sorted(map(tuple, server_concurrency_hourly(records).collect())) == [
        plain(at(0), 2, at(10), 27.0), plain(at(3600), 1, at(3600), 3600.0),
    ]
    assert server_concurrency_hourly(records.where("false")).count() == 0


def test_a_silence_needs_time_and_other_requests(spark):
    requests = [("a.log", s) for s in (0, 600, 1200, 1799, 1799, 9000)] + [("b.log", s) for s in (0, 300, 600, 900, 901, 1799, 5000, 5000, 9700)]
    requests += [("gone.log", 100)] * 99 + [("unknown.log", 100)] * 99 + [("a.log", None)]
    requests = spark.createDataFrame([(f, at(s)) for f, s in requests], "file_path string, timestamp timestamp")
    files = spark.createDataFrame([("a.log", "web1"), ("b.log", "web2"), ("unknown.log", None)], "file_path string, server string")
    got = sorted((tuple(r) for r in server_silences(requests, files, least_others=2).collect()), key=str)
    # Requests at the ends of a silence are not inside it; from 0 to 600 s there is one other, which is too few.
    assert got == [plain("web1", at(600), at(1200), 2), plain("web1", at(1799), at(9000), 2)]
    one = {tuple(r) for r in server_silences(requests, files, least_others=1).collect()} - set(got)
    assert one == {
        plain("web1", at(0), at(600), 1), plain("web1", at(9000), None, 1),
        plain("web2", at(901), at(1799), 1), plain("web2", at(5000), at(9700), 1),
    }
