"""Jobs over a fleet's stop log: routes, visits, tails, gaps, delays and balance.

The log arrives in logging order with repeated pings, late rows and one
shuttle holding a large share of all rows. Exact repeats are removed with a
distinct over all columns (hash-spread on every column, so not skewed), and
per-vehicle work is chunked by day: the day of ``start`` leads every order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import microseconds_between
from tidemark.operators.aggregates import distribution_stats
from tidemark.operators.sequences import collapse_runs, never_decreasing, running_records
from tidemark.sources.tables import read_table

# Rotations applied to the hours-of-day series: (query number, right shift; negative = left).
ROTATIONS = [(1, 0), (2, 1), (3, -1), (4, 6), (5, -12)]
ROUTE_ARROW = "->"
#: Rows of the stop log that one task puts in order.
ROWS_PER_TASK = 200_000


def _stops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vehicle_stops").select("vehicleid", "stops", "start", "logged_at")


def _distinct_stops(spark: SparkSession, base: str, with_null_stops: bool = False) -> DataFrame:
    rows = _stops(spark, base)
    if not with_null_stops:
        rows = rows.where(F.col("stops").isNotNull())
    return rows.distinct().withColumn("day", F.to_date("start"))


def _route_order():
    return [F.col("start"), F.col("stops"), F.col("logged_at")]


def route_summary(rows: DataFrame, keys: list[str], stop: str = "stops", time: str = "start") -> DataFrame:
    """Per group, stops joined by arrows in time order (ties by stop, then log time), with
    first and last time and the number of stops.

    Each hour of a group is ordered and joined on its own, then the hour pieces
    are joined in hour order, so no single sort holds a whole busy group.
    """
    hourly = rows.withColumn("_hour", F.hour(time))
    seq = F.sort_array(F.collect_list(F.struct(F.col(time), F.col(stop), F.col("logged_at"))))
    pieces = hourly.groupBy(*keys, "_hour").agg(seq.alias("_seq"), F.count(F.lit(1)).alias("_n"),
                                                F.min(time).alias("_first"), F.max(time).alias("_last"))
    pieces = pieces.withColumn("_piece", F.array_join(F.transform("_seq", lambda s: s[stop]), ROUTE_ARROW))
    joined = pieces.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_hour", "_piece"))).alias("_p"),
                                       F.sum("_n").cast("long").alias("stop_count"),
                                       F.min("_first").alias("first_start"), F.max("_last").alias("last_start"))
    return joined.select(*keys, F.array_join(F.transform("_p", lambda p: p["_piece"]), ROUTE_ARROW).alias("route"),
                         "first_start", "last_start", "stop_count")


def vehicle_route_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle and day, the route as stops joined by arrows, with first and last stop time."""
    return route_summary(_distinct_stops(spark, base), ["vehicleid", "day"])


def vehicle_stop_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle and day, one row per visit: consecutive pings at the same stop collapsed."""
    runs = collapse_runs(_distinct_stops(spark, base), ["vehicleid", "day"], _route_order(), "stops")
    return runs.groupBy("vehicleid", "day", "run_no").agg(
        F.first("stops").alias("stops"), F.min("start").alias("first_start"), F.max("start").alias("last_start"),
        F.count(F.lit(1)).alias("pings")).select("vehicleid", "day", "run_no", "stops", "first_start",
                                                 "last_start", "pings")


def vehicle_stop_tail(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The last ``n`` stop rows of every vehicle.

    ``row_number() <= n`` is planned as a group limit that already keeps only
    ``n`` rows per vehicle in each task before the shuffle.
    """
    rows = _stops(spark, base).distinct()
    w = Window.partitionBy("vehicleid").orderBy(F.desc("start"), F.desc("logged_at"), F.desc_nulls_last("stops"))
    ranked = rows.withColumn("rank_from_end", F.row_number().over(w)).where(F.col("rank_from_end") <= n)
    return ranked.select("vehicleid", F.col("rank_from_end").cast("int"), "stops", "start", "logged_at")


def vehicle_min_stop_gap(spark: SparkSession, base: str) -> DataFrame:
    """The shortest time in seconds between neighbouring stop rows per vehicle and day."""
    rows = _distinct_stops(spark, base, with_null_stops=True)
    w = Window.partitionBy("vehicleid", "day").orderBy("start")
    gaps = rows.withColumn("_gap", microseconds_between(F.lag("start").over(w), F.col("start")) / F.lit(1e6))
    return gaps.groupBy("vehicleid", "day").agg(F.min("_gap").alias("min_gap_seconds")).where(
        F.col("min_gap_seconds").isNotNull())


def vehicle_delay_records(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose logging delay beats every earlier delay of the same vehicle."""
    rows = _distinct_stops(spark, base, with_null_stops=True)
    rows = rows.withColumn("delay_seconds", microseconds_between(F.col("start"), F.col("logged_at")) / F.lit(1e6))
    order = [F.col("start"), F.col("logged_at"), F.asc_nulls_first("stops")]
    flagged = running_records(rows, ["vehicleid"], "day", order, "delay_seconds")
    return flagged.where("is_record").select("vehicleid", "start", "stops", "delay_seconds")


def vehicle_log_order_check(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle, the row count and whether log times never fall in stop-time order."""
    rows = _stops(spark, base).withColumn("day", F.to_date("start"))
    return never_decreasing(rows, ["vehicleid"], "day", [F.col("start"), F.col("logged_at")], "logged_at")


def vehicle_hourly_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle and rotation query, the imbalance between the two halves of its
    stops-per-hour series after rotating it."""
    rows = _stops(spark, base).distinct()
    per_hour = rows.groupBy("vehicleid", F.hour("start").alias("h")).agg(F.count(F.lit(1)).alias("c"))
    series = per_hour.groupBy("vehicleid").agg(F.map_from_entries(F.collect_list(F.struct("h", "c"))).alias("_m"))
    hours = F.sequence(F.lit(0), F.lit(23))
    series = series.select("vehicleid", F.transform(hours, lambda h: F.coalesce(F.element_at("_m", h),
                                                                                 F.lit(0).cast("long"))).alias("v"))
    queries = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.lit(k).alias("k")) for q, k in ROTATIONS]))
    staged = series.select("vehicleid", "v", queries.alias("_q"))

    def rotated_sum(lo: int, hi: int):
        # position p holds v[(p - k) mod 24] after a right shift by k
        pos = F.sequence(F.lit(lo), F.lit(hi))
        vals = F.transform(pos, lambda p: F.element_at("v", F.pmod(p - F.col("_q.k"), F.lit(24)) + 1))
        return F.aggregate(vals, F.lit(0).cast("long"), lambda acc, x: acc + x)

    return staged.select("vehicleid", F.col("_q.q").cast("int").alias("query_no"),
                         F.abs(rotated_sum(0, 11) - rotated_sum(12, 23)).cast("long").alias("balance"))


def vehicle_stop_map(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle, its stops with counts by stop code, and its stops by count."""
    rows = _distinct_stops(spark, base)
    counts = rows.groupBy("vehicleid", "stops").agg(F.count(F.lit(1)).alias("c"))
    per = counts.groupBy("vehicleid").agg(
        F.sort_array(F.collect_list(F.struct("stops", "c"))).alias("_k"),
        F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("nc"), F.col("stops")))).alias("_n"))
    return per.select("vehicleid", F.transform("_k", lambda s: s["stops"]).alias("stops_by_key"),
                      F.transform("_k", lambda s: s["c"]).alias("counts_by_key"),
                      F.transform("_n", lambda s: s["stops"]).alias("stops_by_count"))


def stop_sequence_reverse(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle-day's stop rows numbered from the last backwards."""
    rows = _distinct_stops(spark, base)
    w = Window.partitionBy("vehicleid", "day").orderBy(*[c.desc() for c in _route_order()])
    return rows.select("vehicleid", "day", F.row_number().over(w).cast("long").alias("pos_from_end"), "stops",
                       "start")


def stop_legs(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each drive from one stop to the next of a vehicle's day, with its ``duration`` in microseconds.

    Codes that differ in case or surrounding spaces are one stop. Neighbouring
    rows at a stop are one visit, so the row before a change of stop is the
    departure and the row after it the arrival.

    The rows are counted first and dealt out to as many tasks as they need, by
    vehicle and day, so a task's memory stays the same however long the log is.
    """
    coded = rows.where("stops IS NOT NULL").select("vehicleid", "start", F.to_date("start").alias("day"), F.upper(F.trim("stops")).alias("to_stop"))
    coded = coded.repartition(rows.count() // rows_per_task + 1, "vehicleid", "day")
    order = Window.partitionBy("vehicleid", "day").orderBy("start", "to_stop")
    legs = coded.select("to_stop", "start", F.lag("to_stop").over(order).alias("from_stop"), F.lag("start").over(order).alias("_left"))
    return legs.where("from_stop <> to_stop").select("from_stop", "to_stop", microseconds_between(F.col("_left"), F.col("start")).alias("duration"))


def stop_leg_times(spark: SparkSession, base: str) -> DataFrame:
    """For each leg between two stops, how often the fleet drove it and how long it took: mean, exact median and longest."""
    stats = distribution_stats(stop_legs(_stops(spark, base)), ["from_stop", "to_stop"], "duration", step=1_000_000)
    return stats.select("from_stop", "to_stop", F.col("rows").alias("legs"), (F.col("total") / F.col("rows") / 1e6).alias("mean_seconds"),
                        (F.col("median") / 1e6).alias("median_seconds"), (F.col("largest") / 1e6).alias("longest_seconds"))


def route_revisions(rows: DataFrame, keys: list[str], late: Column) -> DataFrame:
    """Two versions of each group's route: ``known_route`` without its ``late`` rows, and ``final_route`` with them.

    Late rows before the last punctual one were ``inserted`` into the known
    route, the others ``added`` at its end. All are added if none is punctual.
    """
    row = F.struct("start", "stops", "logged_at", late.alias("late"))
    days = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(row)).alias("_all"), F.max(F.when(~late, row)).alias("_last"))
    stops = lambda part: F.transform(part, lambda s: s["stops"])
    days = days.withColumn("_late", F.filter("_all", lambda s: s["late"]))
    inserted = F.size(F.filter("_late", lambda s: s < F.col("_last"))).cast("long")
    return days.select(*keys, stops(F.filter("_all", lambda s: ~s["late"])).alias("known_route"), stops(F.col("_all")).alias("final_route"),
                       inserted.alias("inserted"), (F.size("_late") - inserted).alias("added"))


def vehicle_route_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How rows logged after their day changed each vehicle's route of that day."""
    return route_revisions(_distinct_stops(spark, base), ["vehicleid", "day"], F.to_date("logged_at") > F.col("day"))


_ROUTE_ROWS = "(SELECT DISTINCT vehicleid, stops, start, logged_at FROM vehicle_stops WHERE stops IS NOT NULL)"
VEHICLE_ROUTE_SUMMARY_SQL = f"""
SELECT vehicleid, start::DATE AS day, string_agg(stops, '->' ORDER BY start, stops, logged_at) AS route,
       min(start) AS first_start, max(start) AS last_start, count(*) AS stop_count
FROM {_ROUTE_ROWS} GROUP BY vehicleid, start::DATE
"""
VEHICLE_STOP_RUNS_SQL = f"""
WITH r AS (SELECT *, start::DATE AS day FROM {_ROUTE_ROWS}),
c AS (SELECT *, CASE WHEN lag(stops) OVER w IS NOT DISTINCT FROM stops THEN 0 ELSE 1 END AS chg FROM r
      WINDOW w AS (PARTITION BY vehicleid, day ORDER BY start, stops, logged_at)),
n AS (SELECT *, sum(chg) OVER (PARTITION BY vehicleid, day ORDER BY start, stops, logged_at
                              ROWS UNBOUNDED PRECEDING) AS run_no FROM c)
SELECT vehicleid, day, run_no::INTEGER AS run_no, first(stops) AS stops, min(start) AS first_start,
       max(start) AS last_start, count(*) AS pings FROM n GROUP BY vehicleid, day, run_no
"""
VEHICLE_STOP_TAIL_SQL = """
SELECT vehicleid, rank_from_end::INTEGER AS rank_from_end, stops, start, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicleid ORDER BY start DESC, logged_at DESC, stops DESC NULLS LAST)
    AS rank_from_end FROM (SELECT DISTINCT * FROM vehicle_stops)) WHERE rank_from_end <= 3
"""
VEHICLE_MIN_STOP_GAP_SQL = """
SELECT vehicleid, day, min(gap) AS min_gap_seconds FROM (
  SELECT vehicleid, start::DATE AS day,
         (epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY vehicleid, start::DATE ORDER BY start))) / 1e6
         AS gap FROM (SELECT DISTINCT * FROM vehicle_stops))
GROUP BY vehicleid, day HAVING min(gap) IS NOT NULL
"""
VEHICLE_DELAY_RECORDS_SQL = """
SELECT vehicleid, start, stops, delay_seconds FROM (
  SELECT *, max(delay_seconds) OVER (PARTITION BY vehicleid ORDER BY start, logged_at, stops NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM (SELECT *, (epoch_us(logged_at) - epoch_us(start)) / 1e6 AS delay_seconds
        FROM (SELECT DISTINCT * FROM vehicle_stops)))
WHERE best IS NOT NULL AND delay_seconds > best
"""
VEHICLE_LOG_ORDER_CHECK_SQL = """
SELECT vehicleid, count(*) AS rows, NOT coalesce(bool_or(bad), false) AS is_sorted FROM (
  SELECT vehicleid, lag(logged_at) OVER (PARTITION BY vehicleid ORDER BY start, logged_at) > logged_at AS bad
  FROM vehicle_stops) GROUP BY vehicleid
"""
VEHICLE_HOURLY_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_stops),
v AS (SELECT vehicleid, hour(start) AS h, count(*) AS c FROM d GROUP BY ALL),
q(query_no, k) AS (VALUES (1, 0), (2, 1), (3, -1), (4, 6), (5, -12)),
vk AS (SELECT DISTINCT vehicleid FROM d),
pos AS (SELECT vk.vehicleid, q.query_no, q.k, p FROM vk, q, range(24) t(p)),
rot AS (SELECT pos.*, coalesce(v.c, 0) AS c FROM pos LEFT JOIN v
        ON v.vehicleid = pos.vehicleid AND v.h = ((pos.p - pos.k) % 24 + 24) % 24)
SELECT vehicleid, query_no::INTEGER AS query_no,
       abs(sum(CASE WHEN p < 12 THEN c ELSE 0 END) - sum(CASE WHEN p >= 12 THEN c ELSE 0 END))::BIGINT AS balance
FROM rot GROUP BY vehicleid, query_no
"""
VEHICLE_STOP_MAP_SQL = f"""
WITH c AS (SELECT vehicleid, stops, count(*) AS c FROM {_ROUTE_ROWS} GROUP BY ALL)
SELECT vehicleid, list(stops ORDER BY stops) AS stops_by_key, list(c ORDER BY stops) AS counts_by_key,
       list(stops ORDER BY c DESC, stops) AS stops_by_count FROM c GROUP BY vehicleid
"""
STOP_SEQUENCE_REVERSE_SQL = f"""
SELECT vehicleid, start::DATE AS day,
       row_number() OVER (PARTITION BY vehicleid, start::DATE ORDER BY start DESC, stops DESC, logged_at DESC)
         AS pos_from_end, stops, start FROM {_ROUTE_ROWS}
"""
STOP_LEG_TIMES_SQL = """
WITH r AS (SELECT vehicleid, start, start::DATE AS day, upper(trim(stops, ' ')) AS code FROM vehicle_stops WHERE stops IS NOT NULL),
l AS (SELECT code AS to_stop, lag(code) OVER w AS from_stop, epoch_us(start) - epoch_us(lag(start) OVER w) AS us FROM r
      WINDOW w AS (PARTITION BY vehicleid, day ORDER BY start, code))
SELECT from_stop, to_stop, count(*) AS legs, sum(us)::DOUBLE / count(*) / 1e6 AS mean_seconds, median(us) / 1e6 AS median_seconds,
       max(us) / 1e6 AS longest_seconds
FROM l WHERE from_stop <> to_stop GROUP BY from_stop, to_stop
"""
VEHICLE_ROUTE_REVISIONS_SQL = f"""
WITH r AS (SELECT *, start::DATE AS day, logged_at::DATE > start::DATE AS late,
                  row_number() OVER (PARTITION BY vehicleid, start::DATE ORDER BY start, stops, logged_at) AS pos FROM {_ROUTE_ROWS}),
m AS (SELECT *, max(CASE WHEN NOT late THEN pos END) OVER (PARTITION BY vehicleid, day) AS last FROM r)
SELECT vehicleid, day, coalesce(list(stops ORDER BY pos) FILTER (NOT late), []) AS known_route, list(stops ORDER BY pos) AS final_route,
       count(*) FILTER (late AND pos < last) AS inserted, count(*) FILTER (late AND pos > coalesce(last, 0)) AS added
FROM m GROUP BY vehicleid, day
"""
