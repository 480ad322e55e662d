"""Reports on landed events against plain versions over the collected rows."""

import os
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from helpers import data_dir, norm
from landfall.operators import activity, volumes
from landfall.plans import activity_reports, decoding, log_reports

MINUTE = 60_000_000


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events of few users, one of them very busy, with ties, exact gaps and times before 1970."""
    rng = random.Random(4)
    start = datetime(1969, 12, 31, 20, tzinfo=timezone.utc)
    rows = [(n, n % 3, n, rng.choice([7, 7, 7, 8, 9, 0, None]), f"/{n}", start + timedelta(minutes=rng.choice([10, 15, 30]) * rng.randrange(90)))
            for n in range(400)]
    return spark.createDataFrame(rows, "event_id long, partition int, offset long, user_id long, url string, kafka_ingest_time timestamp")


def plain_visits(rows):
    by_user, found = defaultdict(list), set()
    for r in rows:
        if r.user_id is not None:
            by_user[r.user_id].append((norm(r.kafka_ingest_time), r.partition, r.offset, r.url))
    for user, views in by_user.items():
        run = []
        for view in [*sorted(views), (1 << 62,)]:
            if run and view[0] - run[-1][0] > 30 * MINUTE:
                found.add((user, run[0][0], run[-1][0], len(run), run[0][3]))
                run = []
            run.append(view)
    return found


def test_visits(spark, small, events):
    for views in (events, decoding.deduplicated_pageviews(spark, small)):
        assert {tuple(map(norm, r)) for r in activity.visits(views).collect()} == plain_visits(views.collect())


def plain_view_before(order, views):
    own = [(norm(v.kafka_ingest_time), v.partition, v.offset, v.event_id) for v in views
           if v.user_id == order.user_id and v.user_id and v.kafka_ingest_time <= order.kafka_ingest_time]
    return max(own)[3] if own else None


def test_last_view_before_an_order(spark, events):
    orders = events.where("offset % 4 = 0").selectExpr("partition", "offset", "user_id", "kafka_ingest_time")
    views = events.where("offset % 4 > 1")
    seen = views.collect()
    got = activity.last_view_before(orders, views).collect()
    assert len(got) == orders.count() and any(r.view for r in got)
    assert all((r.view and r.view.event_id) == plain_view_before(r, seen) for r in got)


def test_orders_keep_their_rows(spark, small):
    orders = {(r.partition, r.offset) for r in decoding.order_rows(spark, small).where("order_id IS NOT NULL").collect()}
    got = activity_reports.pages_before_orders(spark, small).collect()
    assert len(got) == len(orders) and {(r.partition, r.offset) for r in got} == orders
    assert all(r.pageview_time is None or (r.pageview_time <= r.order_time and r.user_id) for r in got)


def test_user_days(spark, events):
    things = events.selectExpr("user_id", "CAST(date(kafka_ingest_time) AS string) AS dt", "kafka_ingest_time",
                               "element_at(array('page_views', 'clicks', 'orders'), partition + 1) AS kind",
                               "IF(offset % 11 = 0, NULL, CAST(offset % 40 AS string)) AS id")
    want = defaultdict(lambda: ({"page_views": set(), "clicks": set(), "orders": set()}, []))
    for r in things.collect():
        if r.user_id:
            kinds, times = want[r.user_id, r.dt]
            kinds[r.kind] |= {r.id} - {None}
            times.append(norm(r.kafka_ingest_time))
    got = {tuple(r)[:2]: tuple(map(norm, r))[2:] for r in activity.user_days(things.unionAll(things)).collect()}
    assert got == {key: (*(len(ids) for ids in kinds.values()), min(times), max(times)) for key, (kinds, times) in want.items()}


def test_periods(spark, events):
    rows = events.selectExpr("*", "IF(offset % 5 < 3, 'a', NULL) AS country", "offset % 7 = 0 AS marketing_opt_in")
    at = defaultdict(dict)
    for r in sorted(rows.collect(), key=lambda r: (r.partition, r.offset)):
        if r.user_id and norm(r.kafka_ingest_time) >= 0:
            at[r.user_id][norm(r.kafka_ingest_time)] = r.country, r.marketing_opt_in
    want = set()
    for user, details in at.items():
        starts = [t for before, t in zip([None, *sorted(details)], sorted(details)) if before is None or details[before] != details[t]]
        want |= {(user, t, end, *details[t]) for t, end in zip(starts, [*starts[1:], None])}
    got = [tuple(map(norm, r)) for r in activity.periods(rows, ["country", "marketing_opt_in"]).collect()]
    assert set(got) == want and len(got) == len(want)


def test_item_sales(spark, small):
    first = {}
    for r in decoding.order_rows(spark, small).where("order_id IS NOT NULL").collect():
        first[r.order_id] = min(first.get(r.order_id, r), r, key=lambda x: (x.partition, x.offset))
    want = defaultdict(lambda: [set(), 0, 0.0])
    for r in first.values():
        for line in r.lines:
            cell = want[r.dt, r.currency, line.sku]
            cell[0].add(r.order_id)
            cell[1] += line.qty
            cell[2] += line.qty * line.unit_price
    got = {(r.dt, r.currency, r.sku): (r.orders, r.quantity, round(r.revenue, 6)) for r in activity_reports.daily_item_sales(spark, small).collect()}
    assert got == {key: (len(ids), quantity, round(revenue, 6)) for key, (ids, quantity, revenue) in want.items()}


def test_crash_groups(spark, small):
    want = defaultdict(lambda: (set(), set(), []))
    for r in decoding.crash_rows(spark, small).where("stack IS NOT NULL").collect():
        ids, versions, times = want[re.sub(r"\([^)\n]*\)", "", r.stack)]
        ids.add(r.crash_id)
        versions.add(r.app_version)
        times += [t for t in [norm(r.kafka_ingest_time)] if t >= 0]
    got = {r.signature: (r.crashes, r.app_versions, norm(r.first_seen), norm(r.last_seen))
           for r in activity_reports.crashes_by_stack(spark, small).collect()}
    assert got == {s: (len(i), sorted(v), min(t, default=None), max(t, default=None)) for s, (i, v, t) in want.items()}


def test_unusual_volumes(spark, small):
    counts = {tuple(r)[:4]: r.num_records for r in log_reports.partition_counts(spark, small).collect() if r.dt >= "1970"}
    days = {(topic, dt) for topic, dt, *_ in counts}
    newest, want = max(slot[1:] for slot in counts), {}
    for topic, last in {(t, d) for t, d in days} | {(t, str(date.fromisoformat(d) + timedelta(n))) for t, d in days for n in range(1, 8)}:
        history = [d for d in (str(date.fromisoformat(last) - timedelta(n)) for n in range(1, 8)) if (topic, d) in days]
        for hour in range(24):
            for minute in ("00", "30"):
                slot = (topic, last, f"{hour:02}", minute)
                total = sum(counts.get((topic, d, *slot[2:]), 0) for d in history)
                if slot in counts or (total and slot[1:] <= newest):
                    want[slot] = counts.get(slot, 0), round(total / len(history), 9) if history else None
    got = {tuple(r)[:4]: (r.num_records, norm(r.usual_records)) for r in activity_reports.slot_volumes(spark, small).collect()}
    assert got == want


def test_reconciliation(spark):
    # Made up for the test: partition 1 has landed nothing, partition 2 is not assigned.
    rows = lambda *keys: spark.createDataFrame([("t", p, o) for p, o in keys], "topic string, partition int, offset long")
    got = volumes.reconciled(rows((0, 1), (0, 5), (0, 6), (2, 1)), rows((0, 3), (0, 5), (0, 6), (0, 6), (0, 9), (1, 4), (2, 2)),
                             rows((0, 0), (1, 0), (3, 0)))
    assert {tuple(r)[1:] for r in got.collect()} == {(0, 2, 1, 2, 1), (1, 0, 0, 1, 0)}


def test_column_profile(spark):
    table = spark.sql("SELECT * FROM VALUES ('t', 'd', 0.0D, '', array(1)), ('t', 'd', -0.0D, 'a', NULL), ('t', 'd', double('NaN'), 'A', array()), "
                      "('t', 'd', double('NaN'), NULL, NULL), ('t', 'e', NULL, NULL, NULL) AS v(topic, dt, n, s, l)")
    assert {tuple(r)[1:] for r in volumes.column_profile(table, ["n", "s", "l"]).collect()} == {
        ("d", "n", 4, 4, 2), ("d", "s", 4, 3, 3), ("d", "l", 4, 2, None), ("e", "n", 1, 0, 0), ("e", "s", 1, 0, 0), ("e", "l", 1, 0, None)}
