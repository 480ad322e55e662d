"""Jobs whose result SQL states exactly, compared with DuckDB over the same tables."""

import pytest

from helpers import data_dir, duck, duck_rows, spark_rows
from landfall.plans import commit_reports as cr
from landfall.plans import log_reports as lr
from landfall.plans import registry_reports as rr

CASES = [
    (lr.topic_route, lr.TOPIC_ROUTE_SQL),
    (lr.assigned_records, lr.ASSIGNED_RECORDS_SQL),
    (lr.envelope_metadata, lr.ENVELOPE_METADATA_SQL),
    (lr.replay_dedup, lr.REPLAY_DEDUP_SQL),
    (lr.unassigned_partitions, lr.UNASSIGNED_PARTITIONS_SQL),
    (lr.retry_duplicates, lr.RETRY_DUPLICATES_SQL),
    (lr.compacted_view, lr.COMPACTED_VIEW_SQL),
    (lr.read_earliest, lr.READ_EARLIEST_SQL),
    (lr.read_from_committed, lr.READ_FROM_COMMITTED_SQL),
    (lr.read_from_time, lr.READ_FROM_TIME_SQL),
    (lr.lost_offsets, lr.LOST_OFFSETS_SQL),
    (lr.offset_gaps, lr.OFFSET_GAPS_SQL),
    (lr.partition_lag, lr.PARTITION_LAG_SQL),
    (lr.read_offset_ranges, lr.READ_OFFSET_RANGES_SQL),
    (lr.broker_date, lr.BROKER_DATE_SQL),
    (lr.broker_hour, lr.BROKER_HOUR_SQL),
    (lr.broker_minute, lr.BROKER_MINUTE_SQL),
    (lr.partition_counts, lr.PARTITION_COUNTS_SQL),
    (lr.late_records, lr.LATE_RECORDS_SQL),
    (lr.lateness_by_topic, lr.LATENESS_BY_TOPIC_SQL),
    (lr.size_stats, lr.SIZE_STATS_SQL),
    (lr.hot_keys, lr.HOT_KEYS_SQL),
    (rr.newest_schemas, rr.NEWEST_SCHEMAS_SQL),
    (cr.newest_commits, cr.NEWEST_COMMITS_SQL),
    (cr.commit_monitoring_rows, cr.COMMIT_MONITORING_ROWS_SQL),
    (cr.append_attribution, cr.APPEND_ATTRIBUTION_SQL),
    (cr.daily_commit_summary, cr.DAILY_COMMIT_SUMMARY_SQL),
    (cr.retried_appends, cr.RETRIED_APPENDS_SQL),
    (cr.missed_slots, cr.MISSED_SLOTS_SQL),
]


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, job, sql, base_name):
    base = f"{data_dir()}/{base_name}"
    df = job(spark, base)
    cols, want = duck_rows(duck(base), sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = spark_rows(df)
    assert got == want, (sum((got - want).values()), sum((want - got).values()))
