"""Jobs over the event stream: as-of lookups, funnels, renaming patterns, undo replay
and merged feeds, all grouped per user (and day) and chunked by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.aggregates import attach_group_counts
from tidemark.operators.ordering import keyed_position
from tidemark.operators.sequences import asof_next_greater, funnel_match, renaming_pattern, undo_replay
from tidemark.sources.tables import read_table
from tidemark.session import checkpoint_root

# Funnel steps, in order.
FUNNEL_STEPS = ["view", "click", "purchase"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "events").select("event_id", "ts", "user_id", "event_type", "value")


def _user_days(spark: SparkSession, base: str) -> DataFrame:
    ev = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                                    & F.col("event_type").isNotNull())
    return ev.withColumn("day", F.to_date("ts"))


def _day_order():
    return [F.col("ts"), F.col("event_id"), F.col("event_type")]


def next_purchase_after_click(spark: SparkSession, base: str) -> DataFrame:
    """For each click, the same user's next purchase time strictly after it (null if none)."""
    ev = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    ev = ev.withColumn("day", F.to_date("ts"))
    clicks = ev.where(F.col("event_type") == "click").select("event_id", "user_id", "day", "ts")
    purchases = ev.where(F.col("event_type") == "purchase").select("user_id", "day", "ts")
    out = asof_next_greater(clicks, purchases, ["user_id"], "ts", "day", "next_purchase_ts")
    return out.select("event_id", "user_id", F.col("ts").alias("click_ts"), "next_purchase_ts")


def event_funnel_match(spark: SparkSession, base: str) -> DataFrame:
    """Per user and day, whether view, click and purchase happen in that order."""
    ev = _user_days(spark, base)
    return funnel_match(ev, ["user_id", "day"], F.struct(*_day_order()), "event_type", FUNNEL_STEPS)


def event_pattern_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per user-day, its event type pattern up to renaming and how many user-days share it.

    Pattern sizes are attached with the most common patterns split off, since a
    few short patterns cover most user-days.
    """
    patterns = renaming_pattern(_user_days(spark, base), ["user_id", "day"], _day_order(), "event_type")
    # the patterns (one row per user-day) feed every branch of the hot-pattern split;
    # written once to the shared checkpoint folder instead of recomputed per branch
    checkpoint_root(spark)
    patterns = patterns.checkpoint(eager=True)
    return attach_group_counts(patterns, ["pattern"], "group_size").select("user_id", "day", "pattern",
                                                                           "group_size")


def event_undo_replay(spark: SparkSession, base: str) -> DataFrame:
    """The events of each user-day that survive when every error undoes the latest survivor."""
    ev = _user_days(spark, base)
    kept = undo_replay(ev, ["user_id", "day"], _day_order(), F.col("event_type") == "error")
    return kept.select("user_id", "day", "event_id", "ts", "event_type")


def event_stable_partition(spark: SparkSession, base: str) -> DataFrame:
    """Per user, error events first, then the rest, each part in time order."""
    ev = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rest = F.when(F.col("event_type") == "error", F.lit(0)).otherwise(F.lit(1))
    ev = ev.withColumn("_rest", rest)
    order = [F.col("_rest"), F.col("ts"), F.asc_nulls_first("event_id"), F.asc_nulls_first("value")]
    out = keyed_position(ev, ["user_id"], order, [F.col("_rest"), F.to_date("ts")])
    return out.select("user_id", "position", "event_id", "event_type", "ts")


def merge_event_feeds(spark: SparkSession, base: str, first: str = "view", second: str = "click") -> DataFrame:
    """Per user, the view and click feeds merged in time order, clicks first on equal times."""
    ev = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    feeds = ev.where(F.col("event_type").isin(first, second))
    feeds = feeds.withColumn("_feed", F.when(F.col("event_type") == second, F.lit(0)).otherwise(F.lit(1)))
    order = [F.col("ts"), F.col("_feed"), F.asc_nulls_first("event_id"), F.asc_nulls_first("value")]
    out = keyed_position(feeds, ["user_id"], order, [F.to_date("ts")])
    return out.select("user_id", "position", "event_id", "event_type", "ts")


_FILTERED = "FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"
NEXT_PURCHASE_SQL = f"""
WITH e AS (SELECT * {_FILTERED})
SELECT c.event_id, c.user_id, c.ts AS click_ts,
       (SELECT min(p.ts) FROM e p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.ts > c.ts)
         AS next_purchase_ts
FROM e c WHERE c.event_type = 'click'
"""
_GROUPED = f"""
WITH g AS (SELECT *, ts::DATE AS day,
                  row_number() OVER (PARTITION BY user_id, ts::DATE ORDER BY ts, event_id, event_type) AS pos
           {_FILTERED} AND event_type IS NOT NULL)"""
EVENT_FUNNEL_SQL = _GROUPED + """,
f AS (SELECT user_id, day, min(CASE WHEN event_type = 'view' THEN pos END) AS v FROM g GROUP BY ALL),
c AS (SELECT g.user_id, g.day, min(CASE WHEN g.event_type = 'click' AND g.pos > f.v THEN g.pos END) AS c
      FROM g JOIN f USING (user_id, day) GROUP BY ALL),
p AS (SELECT g.user_id, g.day, bool_or(g.event_type = 'purchase' AND g.pos > c.c) AS m
      FROM g JOIN c USING (user_id, day) GROUP BY ALL)
SELECT user_id, day, coalesce(m, false) AS matched FROM p
"""
EVENT_PATTERN_SQL = _GROUPED + """,
fp AS (SELECT *, min(pos) OVER (PARTITION BY user_id, day, event_type) AS firstpos FROM g),
pt AS (SELECT user_id, day, string_agg(firstpos::VARCHAR, ',' ORDER BY pos) AS pattern FROM fp GROUP BY ALL)
SELECT user_id, day, pattern, count(*) OVER (PARTITION BY pattern) AS group_size FROM pt
"""
EVENT_STABLE_PARTITION_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY CASE WHEN event_type = 'error' THEN 0 ELSE 1 END,
       ts, event_id NULLS FIRST, value NULLS FIRST) AS position, event_id, event_type, ts {_FILTERED}
"""
MERGE_EVENT_FEEDS_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, CASE WHEN event_type = 'click' THEN 0 ELSE 1 END,
       event_id NULLS FIRST, value NULLS FIRST) AS position, event_id, event_type, ts
{_FILTERED} AND event_type IN ('view', 'click')
"""
EVENT_UNDO_REPLAY_SQL = _GROUPED + """,
s AS (SELECT *, sum(CASE WHEN event_type = 'error' THEN -1 ELSE 1 END)
                  OVER (PARTITION BY user_id, day ORDER BY pos ROWS UNBOUNDED PRECEDING) AS s FROM g),
m AS (SELECT *, min(s) OVER (PARTITION BY user_id, day ORDER BY pos
                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM s)
SELECT user_id, day, event_id, ts, event_type FROM m
WHERE event_type <> 'error' AND (later IS NULL OR later >= s)
"""
