"""What users did, from landed events: visits, what preceded an event, daily activity, profiles, sales and crashes.

One account can hold a large share of all events. Steps that depend on the order
of a user's events therefore work in time slots: events are reduced or ordered
within a slot, and a window over one row per user and slot carries over what
earlier slots contribute. No window ever holds all events of a busy user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600
DAY_SECONDS = 86_400


def _slot(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time) if isinstance(time, str) else time) / (seconds * 1_000_000))


def visits(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of one user's page views that follow each other by at most ``gap_minutes``.

    Views in one slot as long as the gap always belong together, so each slot is
    one row before the slots of a user are joined to visits. Views without a user are left out.
    """
    seconds = gap_minutes * 60
    time = F.col("kafka_ingest_time")
    slots = (views.where(F.col("user_id").isNotNull()).groupBy("user_id", _slot(time, seconds).alias("slot"))
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("views"),
                  F.min(F.struct(time, "partition", "offset", "url")).alias("entry")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("new", F.coalesce(pause > seconds * 1_000_000, F.lit(True)).cast("long"))
    return (starts.withColumn("visit", F.sum("new").over(in_order)).groupBy("user_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("views").alias("page_views"),
                 F.min("entry").alias("entry"))
            .select("user_id", "session_start", "session_end", "page_views", F.col("entry.url").alias("entry_url")))


def last_view_before(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Every order with ``view``, the newest page view of its user that is not later than the order, or NULL.

    Both sides have ``user_id``, ``kafka_ingest_time``, ``partition`` and
    ``offset``. Of views at one time the one with the highest partition, then the
    highest offset, counts. User 0 means unknown and has no views.
    """
    view = F.struct(F.col("kafka_ingest_time").alias("time"), "partition", "offset", "event_id", "url")
    known = views.where(F.col("user_id") != 0).select("user_id", view.alias("view"), F.col("kafka_ingest_time").alias("time"),
                                                      F.lit(None).cast(orders.schema).alias("asked"))
    asking = orders.select("user_id", F.lit(None).cast(known.schema["view"].dataType).alias("view"),
                           F.col("kafka_ingest_time").alias("time"), F.struct("*").alias("asked"))
    events = known.unionByName(asking).withColumn("slot", _slot("time", SLOT_SECONDS))
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user_id", "slot").agg(F.max("view").alias("newest"))
               .select(F.col("user_id").alias("_user"), F.col("slot").alias("_slot"), F.max("newest").over(earlier).alias("carried")))
    # At equal times the view comes first, so that the order sees it.
    so_far = Window.partitionBy("user_id", "slot").orderBy("time", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("seen", F.max("view").over(so_far)).where(F.col("asked").isNotNull())
    return (placed.join(carried, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("slot") == F.col("_slot")))
            .select("asked.*", F.coalesce("seen", "carried").alias("view")))


def user_days(events: DataFrame) -> DataFrame:
    """Different page views, clicks and orders per user and day, and when the user was first and last seen on it.

    ``events`` has ``user_id``, ``dt``, ``kafka_ingest_time``, the ``kind``
    (the name of its column here) and ``id`` of what happened. A producer's
    repeats share an id and count once. User 0 means unknown and is left out.
    """
    time = F.col("kafka_ingest_time")
    once = (events.where(F.col("user_id") != 0).groupBy("user_id", "dt", "kind", "id")
            .agg(F.min(time).alias("first"), F.max(time).alias("last")))
    counts = [F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(kind) for kind in ("page_views", "clicks", "orders")]
    return once.groupBy("user_id", "dt").agg(*counts, F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def _with_neighbour(rows: DataFrame, value: str, name: str, later: bool) -> DataFrame:
    """``rows`` with the ``value`` of the same user's previous (or next) row in ``time`` as ``name``, NULL without one."""
    rows = rows.withColumn("slot", _slot("time", DAY_SECONDS))
    order, edge = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    beyond = (rows.groupBy("user_id", "slot").agg(edge(value, "time").alias("edge"))
              .select("user_id", "slot", F.lag("edge").over(Window.partitionBy("user_id").orderBy(order("slot"))).alias("beyond")))
    inside = F.lag(value).over(Window.partitionBy("user_id", "slot").orderBy(order("time")))
    return (rows.withColumn("inside", inside).join(beyond, ["user_id", "slot"])
            .withColumn(name, F.coalesce("inside", "beyond")).drop("slot", "inside", "beyond"))


def periods(rows: DataFrame, details: list[str]) -> DataFrame:
    """For how long each user's ``details`` held: ``user_id``, ``valid_from``, ``valid_to`` (NULL for the last) and the details.

    A period starts where a row differs from the user's row before it in time. Of
    rows at one time the one with the highest partition, then the highest offset,
    counts. User 0 means unknown and times before 1970 mean unset; both are left out.
    """
    newest = F.max(F.struct("partition", "offset", F.struct(*details).alias("details")))
    points = (rows.where((F.col("user_id") != 0) & (F.unix_micros("kafka_ingest_time") >= 0))
              .groupBy("user_id", F.col("kafka_ingest_time").alias("time")).agg(newest.alias("newest"))
              .select("user_id", "time", "newest.details"))
    starts = _with_neighbour(points, "details", "before", later=False).where(~F.col("details").eqNullSafe(F.col("before"))).drop("before")
    return _with_neighbour(starts, "time", "valid_to", later=True).select(
        "user_id", F.col("time").alias("valid_from"), "valid_to", "details.*")


def item_sales(orders: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per day, currency and article, from nested order lines.

    Of rows with one ``order_id`` the one with the lowest partition, then offset, counts.
    """
    order = F.struct("partition", "offset", "dt", "currency", "lines")
    lines = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min_by(order, F.struct("partition", "offset")).alias("o"))
             .select("order_id", "o.dt", "o.currency", F.explode("o.lines").alias("line")))
    by_order = lines.groupBy("order_id", "dt", "currency", "line.sku").agg(
        F.sum("line.qty").alias("quantity"), F.sum(F.col("line.qty") * F.col("line.unit_price")).alias("revenue"))
    return by_order.groupBy("dt", "currency", "sku").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))


def crash_groups(crashes: DataFrame) -> DataFrame:
    """Crashes with the same stack trace, apart from source positions in brackets.

    Times before 1970 mean that the producer sent none, and do not count.
    """
    signature = F.regexp_replace("stack", r"\([^)\n]*+\)", "")
    time = F.when(F.unix_micros("kafka_ingest_time") >= 0, F.col("kafka_ingest_time"))
    return (crashes.where(F.col("stack").isNotNull()).groupBy(signature.alias("signature"))
            .agg(F.count_distinct("crash_id").alias("crashes"), F.sort_array(F.collect_set("app_version")).alias("app_versions"),
                 F.min(time).alias("first_seen"), F.max(time).alias("last_seen")))
