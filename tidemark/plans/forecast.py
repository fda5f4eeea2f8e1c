"""Forecast jobs over district and state death reports, and over event counts.

The district sheet holds cumulative deaths per district and day, reloaded and
corrected over time; the state sheet holds each state's own cumulative deaths
under day-month labels. The jobs turn them into daily series, choose a
polynomial degree per series on a seven-day holdout, forecast 14 days with
error bands, roll districts up onto their state, and add cumulative bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import datetime

from tidemark.functions.dates import parse_day_month
from tidemark.operators import forecast as fc
from tidemark.operators.backtest import backtest
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table
from tidemark.sources.workbook import workbook_scan, workbook_sink

STATE_LABEL_YEAR = 2026


# ---------------------------------------------------------------------------
# inputs
# ---------------------------------------------------------------------------

def district_series_of(reports: DataFrame) -> DataFrame:
    """The district series: latest load per district and day, positioned and differenced."""
    latest = fc.latest_per_day(reports, "district", "report_date", "deceased", "loaded_at")
    return fc.daily_from_cumulative(latest, "district", "report_date", "deceased")


def district_states(reports: DataFrame) -> DataFrame:
    """The states each district's reporting rows name."""
    return reports.where(F.col("deceased").isNotNull()).select("district", "state").distinct()


def state_series_of(state_reports: DataFrame, year: int = STATE_LABEL_YEAR) -> DataFrame:
    """Each state's own series: parseable labels with a count; the larger count on a repeated date."""
    dated = state_reports.select("state", parse_day_month(F.col("row_label"), year).alias("report_date"),
                                 "deceased")
    dated = dated.where(F.col("report_date").isNotNull() & F.col("deceased").isNotNull())
    per_day = dated.groupBy("state", "report_date").agg(F.max("deceased").alias("deceased"))
    return fc.daily_from_cumulative(per_day, "state", "report_date", "deceased")


def _district_series(spark: SparkSession, base: str) -> DataFrame:
    reports = read_table(spark, base, "district_reports").select(
        "district", "report_date", "deceased", "loaded_at")
    return district_series_of(reports)


# ---------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------

def district_daily_deaths(spark: SparkSession, base: str, conflicts: str | None = None) -> DataFrame:
    """Each district's cumulative deaths as a positioned daily series.

    District days whose reports carry differing counts are written as Parquet
    to ``conflicts``, or else to a new folder under the checkpoint folder. They
    come from the aggregate that picks each day's count, which is worked out once.
    """
    folder = scratch_path(spark, "district-days")
    reports = read_table(spark, base, "district_reports").select("district", "report_date", "deceased", "loaded_at")
    fc.latest_per_day(reports, "district", "report_date", "deceased", "loaded_at", spread=True).write.parquet(f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    differing = days.where("min_value < max_value").select("district", "report_date", "min_value", "max_value")
    differing.write.parquet(conflicts or f"{folder}/conflicts")
    return fc.daily_from_cumulative(days, "district", "report_date", "deceased")


def district_series_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """District days whose reports disagree on the death count (corrections or errors)."""
    reports = read_table(spark, base, "district_reports").select("district", "report_date", "deceased")
    return fc.conflicting_days(reports, "district", "report_date", "deceased")


def forecast_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Mark each district's last seven series rows as the test set."""
    split = fc.holdout_split(_district_series(spark, base), "district")
    return split.select("district", "report_date", "position", "daily", "is_test")


def poly_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fitted values of least-squares trends of degrees 2-5 over each whole district series."""
    return fc.trend_fits(_district_series(spark, base), "district")


def forecast_degree_choice(spark: SparkSession, base: str) -> DataFrame:
    """Each district's polynomial degree, chosen on the seven held-out days."""
    return fc.choose_degree(_district_series(spark, base), "district")


def _district_forecast(spark: SparkSession, base: str):
    return fc.forecast_frames(_district_series(spark, base), "district")


_BAND_COLS = ["lower_1", "upper_1", "lower_2", "upper_2"]


def district_forecast_14d(spark: SparkSession, base: str) -> DataFrame:
    """Daily deaths for the 14 days after each district's last report, with two bands."""
    _, _, future = _district_forecast(spark, base)
    return future.select("district", "position", "report_date", "predicted", *_BAND_COLS)


def district_history_bands(spark: SparkSession, base: str) -> DataFrame:
    """Fitted daily deaths over each district's history with bands from preceding residuals."""
    _, history, _ = _district_forecast(spark, base)
    return history.select("district", "report_date", "position", "actual_cumulative", "actual_daily",
                          "predicted", *_BAND_COLS)


def _state_rollup(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    reports = read_table(spark, base, "district_reports").select(
        "district", "state", "report_date", "deceased", "loaded_at")
    series = district_series_of(reports.drop("state"))
    _, history, future = fc.forecast_frames(series, "district")
    preds = (history.select("district", "report_date", "predicted")
             .unionByName(future.select("district", "report_date", "predicted")))
    child = preds.join(district_states(reports), "district").select("state", "report_date", "predicted")
    state = state_series_of(read_table(spark, base, "state_reports"))
    rolled = fc.parent_rollup(state, child, "state")
    return history, future, rolled


def state_rollup_forecast(spark: SparkSession, base: str) -> DataFrame:
    """District predictions summed onto each state's own series, with one band width per state."""
    _, _, rolled = _state_rollup(spark, base)
    return rolled.select("state", "report_date", "position", "actual_cumulative", "actual_daily",
                         "predicted", *_BAND_COLS)


def _report_rows(spark: SparkSession, base: str) -> DataFrame:
    """History and future rows of every district and state series, with daily bands."""
    history, future, rolled = _state_rollup(spark, base)
    cols = ["level", "series", "report_date", "position", "actual_cumulative", "actual_daily", "predicted",
            *_BAND_COLS, "n"]
    districts = (history.withColumn("level", F.lit("district")).withColumnRenamed("district", "series")
                 .unionByName(future.withColumn("level", F.lit("district")).withColumnRenamed("district", "series"),
                              allowMissingColumns=True))
    states = rolled.withColumn("level", F.lit("state")).withColumnRenamed("state", "series")
    return districts.select(*cols).unionByName(states.select(*cols))


def cumulative_forecast_bands(spark: SparkSession, base: str) -> DataFrame:
    """Running totals of predicted deaths for every series, with standard-error bands."""
    rows = fc.cumulative_bands(_report_rows(spark, base), ["level", "series"])
    return rows.select("level", "series", "position", "report_date", "predicted_cumulative",
                       "cumulative_lower_1", "cumulative_upper_1", "cumulative_lower_2", "cumulative_upper_2")


def forecast_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole forecast as one table: every district and state, history and 14 future days,
    with daily bands, cumulative predictions and cumulative bands.

    ``state`` names the workbook a row belongs to: a district's state, or the state itself.
    """
    reports = read_table(spark, base, "district_reports").select("district", "state", "deceased")
    rows = fc.cumulative_bands(_report_rows(spark, base), ["level", "series"])
    states = district_states(reports).withColumnRenamed("district", "series").withColumn("level", F.lit("district"))
    with_state = rows.join(states, ["level", "series"], "left")
    state = F.when(F.col("level") == "state", F.col("series")).otherwise(F.col("state"))
    return with_state.withColumn("state", state).select(
        "level", "state", "series", "report_date", "position",
        (F.col("position") > F.col("n")).alias("is_future"),
        "actual_cumulative", "actual_daily", "predicted", *_BAND_COLS,
        "predicted_cumulative", "cumulative_lower_1", "cumulative_upper_1",
        "cumulative_lower_2", "cumulative_upper_2")


def district_forecast_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole forecast job's report table (see :func:`forecast_report`)."""
    return forecast_report(spark, base)


def export_workbooks(report: DataFrame, folder: str, run_date: datetime.date | None = None) -> DataFrame:
    """Write the report as one workbook per state (run date in the file name) with one sheet
    per series, header row and no index; returns the manifest of sheets."""
    day = (run_date or datetime.date.today()).strftime("%Y%m%d")
    rows = report.withColumnRenamed("series", "sheet")
    return workbook_sink(rows, folder, "state", "sheet", file_name=f"{{key}}_{day}.xlsx", order=["position"], apart="level")


def forecast_workbook_export(spark: SparkSession, base: str) -> DataFrame:
    """The forecast report written as workbooks, one per state, with a manifest of sheets."""
    return export_workbooks(forecast_report(spark, base), scratch_path(spark, "forecast-workbooks"))


DISTRICT_SHEET, STATE_SHEET = "District wise Cases", "State wise"


def load_forecast_workbooks(spark: SparkSession, folder: str, year: int = STATE_LABEL_YEAR) -> DataFrame:
    """The district and state sheets of all workbooks in ``folder`` as one table, one row per sheet row.

    A workbook may hold either sheet or both, and a table may go on in further
    sheets and files. Dates are read as the days they show. A file that can't
    be read is an error, so that no rows are missed.
    """

    def rows(sheet: str, schema: str) -> DataFrame:
        found = workbook_scan(spark, folder, schema, sheet)
        lacking = F.col("error").startswith("KeyError")  # a workbook without this sheet
        broken = F.raise_error(F.concat(F.col("path"), F.lit(": "), F.col("error"))).cast("boolean")
        return found.where(F.when(F.col("error").isNull(), True).when(lacking, False).otherwise(broken))

    districts = rows(DISTRICT_SHEET, "district string, state string, report_date date, deceased long, positive long")
    states = rows(STATE_SHEET, "state string, row_label string, deceased long")
    columns = ["level", "series", "state", "report_date", "deceased", "positive"]
    districts = districts.withColumns({"level": F.lit("district"), "series": F.col("district")}).select(*columns)
    return districts.unionByName(states.withColumns({
        "level": F.lit("state"), "series": F.col("state"), "report_date": parse_day_month(F.col("row_label"), year), "positive": F.lit(None).cast("long"),
    }).select(*columns))


# ---------------------------------------------------------------------------
# event counts through the same forecast
# ---------------------------------------------------------------------------

def event_type_series(events: DataFrame) -> DataFrame:
    """Per event type, the running total of daily counts over the common day range (0-filled)."""
    ev = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull()).select(
        "event_type", F.to_date("ts").alias("day"))
    counts = ev.groupBy("event_type", "day").agg(F.count(F.lit(1)).alias("cnt"))
    spans = counts.groupBy("event_type").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # one row per event type: the common range is an aggregate over an already reduced table
    everywhere = Window.partitionBy()
    spans = spans.select("event_type", F.min("lo").over(everywhere).alias("lo"),
                         F.max("hi").over(everywhere).alias("hi"))
    grid = spans.select("event_type", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = grid.join(counts, ["event_type", "day"], "left").select(
        "event_type", F.col("day").alias("report_date"), F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"))
    w = Window.partitionBy("event_type").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = filled.withColumn("cumulative", F.sum("cnt").over(w))
    return fc.daily_from_cumulative(cumulative, "event_type", "report_date", "cumulative")


def daily_event_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Events of each type expected on each of the next 14 days, with bands."""
    events = read_table(spark, base, "events").select("ts", "event_type")
    _, _, future = fc.forecast_frames(event_type_series(events), "event_type")
    return future.select("event_type", "position", F.col("report_date").alias("day"), "predicted", *_BAND_COLS)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The district forecast replayed every 14 series rows back, scored against the deaths then reported."""
    return backtest(_district_series(spark, base), "district")
