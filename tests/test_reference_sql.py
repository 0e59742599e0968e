"""Every table job with an exact answer equals its DuckDB statement on the shared tables."""

import os

import pytest

from helpers import duck_rows, rows
from weblogkit import catalog
from weblogkit.plans.reference_sql import SQL

JOB_FOR = {"sessionize": "sessionize_logs"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(catalog, JOB_FOR.get(name, name))(spark, tables_dir)
    assert rows(df) == duck_rows(tables_dir, SQL[name])


def test_dwell_time_matches_event_lists(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sql = SQL["sessionize"].replace("SELECT * FROM sessions", """SELECT endpoint, count(*) AS views, avg(dwell) AS mean_dwell_s,
  sum(dwell) AS total_dwell_s
FROM (SELECT events[i].endpoint AS endpoint,
             (epoch_us(events[i + 1]."timestamp") - epoch_us(events[i]."timestamp")) / 1e6 AS dwell
      FROM (SELECT events, unnest(range(1, CAST(len(events) AS BIGINT))) AS i FROM sessions))
WHERE dwell IS NOT NULL GROUP BY endpoint""")
    got = catalog.endpoint_dwell_time(spark, d).select("endpoint", "views", "mean_dwell_s", "total_dwell_s")
    assert rows(got) == duck_rows(d, sql)
