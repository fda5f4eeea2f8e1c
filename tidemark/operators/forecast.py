"""Keyed polynomial trend forecasting with holdout model selection and error bands.

A *series* is one row per key and position: ``key``, ``report_date``, ``position``
(1..n in date order, calendar gaps ignored), ``cumulative`` and ``daily`` (the
first difference of ``cumulative``; 0 on position 1). Every step below is a
keyed aggregate, join or bounded window, so the whole forecast is one lazy
plan that shuffles on the key and nothing else.

Least squares without a solver: positions are always ``1..N``, so the discrete
Chebyshev (Gram) polynomials ``P0..P5`` are orthogonal on every series. The
coefficient of ``Pk`` is ``sum(y*Pk) / sum(Pk^2)``, independent of the degree,
so one grouped sum gives the fits of all candidate degrees at once, and the
same expressions extrapolate to future positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

MAX_DEGREE = 5
CANDIDATE_DEGREES = (2, 3, 4, 5)
HOLDOUT = 7            # held-out rows for choosing the degree
HORIZON = 14           # future days forecast after the last report
MIN_ROWS = 13          # HOLDOUT + 6 coefficients of a degree-5 fit
BAND_WIDTHS = (1, 2)   # bands at k = 1 and k = 2 spreads


def gram_basis(x: Column, n: Column, degree: int = MAX_DEGREE) -> list[Column]:
    """Gram polynomials ``P0..P_degree`` at ``x`` for the grid ``1..n``.

    ``P(k+1) = t*Pk - k^2 (n^2 - k^2) / (4 (4k^2 - 1)) * P(k-1)`` with
    ``t = x - (n + 1) / 2``; valid for any ``x``, so it also extrapolates.
    """
    n = n.cast("double")
    t = x.cast("double") - (n + F.lit(1.0)) / F.lit(2.0)
    basis = [F.lit(1.0), t]
    for k in range(1, degree):
        a = F.lit(float(k * k)) * (n * n - F.lit(float(k * k))) / F.lit(float(4 * (4 * k * k - 1)))
        basis.append(t * basis[k] - a * basis[k - 1])
    return basis[: degree + 1]


def basis_columns(x: Column, n: Column, prefix: str) -> dict[str, Column]:
    return {f"{prefix}{k}": col for k, col in enumerate(gram_basis(x, n))}


def _window_coefficients(y: Column, prefix: str, mask: Column | None, by: Window, out: str) -> dict[str, Column]:
    """Coefficients ``sum(y*Pk) / sum(Pk^2)`` over the rows of ``by`` where ``mask`` holds."""
    cols = {}
    for k in range(MAX_DEGREE + 1):
        p = F.col(f"{prefix}{k}")
        num, den = y.cast("double") * p, p * p
        if mask is not None:
            num, den = F.when(mask, num), F.when(mask, den)
        cols[f"{out}{k}"] = F.try_divide(F.sum(num).over(by), F.sum(den).over(by))
    return cols


def fit_value(coef: str, basis: str, degree: Column | int) -> Column:
    """``sum over k <= degree of coef_k * basis_k`` from columns already in scope."""
    deg = degree if isinstance(degree, Column) else F.lit(degree)
    total = F.col(f"{coef}0") * F.col(f"{basis}0") + F.col(f"{coef}1") * F.col(f"{basis}1")
    for k in range(2, MAX_DEGREE + 1):
        total = total + F.when(deg >= k, F.col(f"{coef}{k}") * F.col(f"{basis}{k}")).otherwise(F.lit(0.0))
    return total


def round_forecast(value: Column) -> Column:
    """Round to six places first, then to an integer, half to even.

    The first step absorbs summation-order noise so that a fit landing on a
    half rounds the same way however the sums were ordered.
    """
    return F.bround(F.bround(value, 6), 0).cast("long")


# ---------------------------------------------------------------------------
# series
# ---------------------------------------------------------------------------

def latest_per_day(reports: DataFrame, key: str, date: str, value: str, loaded: str,
                   carry: tuple[str, ...] = (), spread: bool = False) -> DataFrame:
    """One row per ``(key, date)``: the row with the latest ``loaded``, ties to the larger ``value``.

    Rows with a null ``value`` are dropped first. A partial aggregate, so a hot
    key is reduced map-side before the shuffle. With ``spread``, ``min_value``
    and ``max_value`` tell what the day's rows range over.
    """
    range_of = [F.min(value).alias("min_value"), F.max(value).alias("max_value")] if spread else []
    best = F.max(F.struct(F.col(loaded), F.col(value), *[F.col(c) for c in carry])).alias("_best")
    out = reports.where(F.col(value).isNotNull()).groupBy(key, date).agg(best, *range_of)
    return out.select(key, date, F.col(f"_best.{value}").alias(value), F.col(f"_best.{loaded}").alias(loaded),
                      *[F.col(f"_best.{c}").alias(c) for c in carry], *(["min_value", "max_value"] if spread else []))


def conflicting_days(reports: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """``(key, date)`` pairs whose non-null ``value`` differs between rows, with the values seen."""
    return (reports.where(F.col(value).isNotNull()).groupBy(key, date)
            .agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                 F.count_distinct(value).alias("distinct_values"))
            .where(F.col("distinct_values") > 1))


def daily_from_cumulative(df: DataFrame, key: str, date: str, cumulative: str) -> DataFrame:
    """Number each key's rows by date and difference the cumulative column.

    ``daily`` is 0 on position 1 and ``c(x) - c(x-1)`` after; falls stay negative.
    """
    w = Window.partitionBy(key).orderBy(date)
    return df.select(
        F.col(key), F.col(date),
        F.row_number().over(w).cast("long").alias("position"),
        F.col(cumulative).cast("long").alias("cumulative"),
        F.coalesce(F.col(cumulative) - F.lag(cumulative).over(w), F.lit(0)).cast("long").alias("daily"),
    )


def with_series_length(series: DataFrame, key: str) -> DataFrame:
    """Attach ``n``, the number of rows of the row's key."""
    return series.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key)).cast("long"))


def holdout_split(series: DataFrame, key: str, holdout: int = HOLDOUT) -> DataFrame:
    """Mark the last ``holdout`` rows of every key as test rows."""
    s = with_series_length(series, key)
    return s.withColumn("is_test", F.col("position") > F.col("n") - F.lit(holdout))


# ---------------------------------------------------------------------------
# fitting and model choice
# ---------------------------------------------------------------------------

def trend_fits(series: DataFrame, key: str, degrees=CANDIDATE_DEGREES, min_rows: int = 6) -> DataFrame:
    """Least-squares fitted values of every candidate degree over each whole series.

    All sums are window aggregates over the key, so the series is shuffled once.
    """
    by = Window.partitionBy(key)
    s = with_series_length(series, key).where(F.col("n") >= min_rows)
    s = s.withColumns(basis_columns(F.col("position"), F.col("n"), "_v"))
    s = s.withColumns(_window_coefficients(F.col("daily"), "_v", None, by, "_c"))
    fits = s.withColumns({f"_fit{d}": fit_value("_c", "_v", d) for d in degrees})
    deg = F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.col(f"_fit{d}").alias("f")) for d in degrees]))
    out = fits.select(key, "position", deg.alias("_e"))
    return out.select(key, F.col("_e.d").cast("int").alias("degree"), "position", F.col("_e.f").alias("fitted"))


def holdout_error(predicted: Column, actual: Column, i: Column) -> Column:
    """What test row ``i`` (from 1) adds to a degree's score: its relative error in percent, twice that from row 5 on."""
    relative = F.try_divide(F.lit(100.0) * (predicted - actual).cast("double"), actual.cast("double"))
    error = F.when(actual == 0, F.lit(0)).otherwise(F.bround(relative, 0)).cast("long")
    return F.when(i >= 1, F.when(i <= 4, F.lit(1)).otherwise(F.lit(2)) * F.abs(error))


def best_degree(scores: dict[int, Column]) -> Column:
    """The lowest score with its degree; the lowest degree breaks ties."""
    return F.least(*[F.struct(score.alias("score"), F.lit(d).alias("degree")) for d, score in scores.items()])


def _scored(series: DataFrame, key: str, holdout: int, min_rows: int, degrees) -> DataFrame:
    """Series rows of long-enough keys with the holdout score of every degree and the choice.

    Adds ``n``, ``_score{d}``, ``degree`` and ``score``. Window aggregates only.
    """
    by = Window.partitionBy(key)
    s = with_series_length(series, key).where(F.col("n") >= min_rows)
    train_n = F.col("n") - F.lit(holdout)
    s = s.withColumns(basis_columns(F.col("position"), train_n, "_q"))
    s = s.withColumns(_window_coefficients(F.col("daily"), "_q", F.col("position") <= train_n, by, "_t"))
    i = F.col("position") - train_n
    s = s.withColumns({f"_err{d}": holdout_error(round_forecast(fit_value("_t", "_q", d)), F.col("daily"), i) for d in degrees})
    s = s.withColumns({f"_score{d}": F.sum(f"_err{d}").over(by).cast("long") for d in degrees})
    return s.withColumn("_best", best_degree({d: F.col(f"_score{d}") for d in degrees})).withColumns(
        {"degree": F.col("_best.degree").cast("int"), "score": F.col("_best.score").cast("long")})


def choose_degree(series: DataFrame, key: str, holdout: int = HOLDOUT, min_rows: int = MIN_ROWS,
                  degrees=CANDIDATE_DEGREES) -> DataFrame:
    """Pick each key's degree by weighted relative error on its last ``holdout`` rows.

    For test row ``i``, ``e = round_half_even(100 (p - y) / y)`` (0 when ``y = 0``)
    with ``p`` the rounded prediction of a fit on the rows before the holdout.
    ``score = sum |e|`` of rows 1-4 plus twice that of rows 5-7: integer weights
    1 and 2 stand for 0.1 and 0.2 on two-place errors, so ties are exact. The
    lowest score wins and the lowest degree breaks ties.
    """
    s = _scored(series, key, holdout, min_rows, degrees)
    return s.where(F.col("position") == F.col("n")).select(key, "n", "degree", "score")


def residual_sd(sum_sq: Column) -> Column:
    """``floor(sqrt(sum of squared residuals / 6))``: residuals are not centred."""
    return F.floor(F.sqrt(sum_sq / F.lit(6.0))).cast("long")


def error_bands(pred: Column, spread: Column, clip: bool) -> dict[str, Column]:
    out = {}
    for k in BAND_WIDTHS:
        lo = pred - F.lit(k) * spread
        hi = pred + F.lit(k) * spread
        if clip:
            lo, hi = F.greatest(F.lit(0).cast("long"), lo), F.greatest(F.lit(0).cast("long"), hi)
        out[f"lower_{k}"] = F.when(spread.isNotNull(), lo).cast("long")
        out[f"upper_{k}"] = F.when(spread.isNotNull(), hi).cast("long")
    return out


def fitted_series(series: DataFrame, key: str, min_rows: int = MIN_ROWS, holdout: int = HOLDOUT) -> DataFrame:
    """Every row of each long-enough key with its chosen fit, refitted on all rows.

    Carries ``n``, ``degree``, ``score``, the coefficients ``_c0.._c5`` of the
    refit, the rounded fit ``_r``, ``predicted = max(0, _r)``, the history
    spread ``_s`` (null on rows 1-7) and the future spread ``s``.

    One hash exchange on the key feeds every window below; each key's rows are
    at most one per reported day, so a partition holds whole keys cheaply.
    """
    by = Window.partitionBy(key)
    s = _scored(series, key, holdout, min_rows, CANDIDATE_DEGREES)
    s = s.withColumns(basis_columns(F.col("position"), F.col("n"), "_v"))
    s = s.withColumns(_window_coefficients(F.col("daily"), "_v", None, by, "_c"))
    s = s.withColumn("_r", round_forecast(fit_value("_c", "_v", F.col("degree"))))
    s = s.withColumn("predicted", F.greatest(F.lit(0).cast("long"), F.col("_r")))
    tail_sq = F.when(F.col("position") > F.col("n") - F.lit(holdout),
                     F.pow((F.col("daily") - F.col("_r")).cast("double"), 2))
    trailing = Window.partitionBy(key).orderBy("position").rowsBetween(-7, -1)
    sq = F.pow((F.col("daily") - F.col("predicted")).cast("double"), 2)
    return s.withColumns({
        "s": residual_sd(F.sum(tail_sq).over(by)),
        "_s": F.when(F.col("position") >= 8, residual_sd(F.sum(sq).over(trailing))),
    })


def forecast_frames(series: DataFrame, key: str, min_rows: int = MIN_ROWS,
                    horizon: int = HORIZON) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(model, history, future)`` for every key with at least ``min_rows`` rows.

    * ``model``: key, n, degree, score, last_date, future spread ``s``.
    * ``history``: each series row with ``predicted = max(0, r(x))`` and bands from
      the seven preceding residuals (null on rows 1-7), clipped at 0.
    * ``future``: positions ``n+1..n+horizon`` with ``predicted = r(x)`` (may be
      negative) and constant-width, unclipped bands from the last seven residuals
      of the unclipped fit.
    """
    # the fitted series (one row per key and reported day) feeds history, model and
    # future; it is checkpointed once so the report does not recompute it per branch
    checkpoint_root(series.sparkSession)
    fitted = fitted_series(series, key, min_rows).checkpoint(eager=True)
    history = fitted.select(key, "report_date", "position", F.col("cumulative").alias("actual_cumulative"),
                            F.col("daily").alias("actual_daily"), "predicted",
                            *[c.alias(name) for name, c in error_bands(F.col("predicted"), F.col("_s"), True).items()],
                            "n", "degree")
    last = fitted.where(F.col("position") == F.col("n"))
    model = last.select(key, "n", "degree", "score", F.col("report_date").alias("last_date"), "s")
    steps = last.select(key, "n", "degree", "s", "report_date", *[f"_c{k}" for k in range(MAX_DEGREE + 1)],
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    steps = steps.withColumn("position", (F.col("n") + F.col("_step")).cast("long"))
    steps = steps.withColumns(basis_columns(F.col("position"), F.col("n"), "_v"))
    steps = steps.withColumn("predicted", round_forecast(fit_value("_c", "_v", F.col("degree"))))
    future = steps.select(key, "position", F.date_add("report_date", F.col("_step")).alias("report_date"),
                          "predicted",
                          *[c.alias(name) for name, c in error_bands(F.col("predicted"), F.col("s"), False).items()],
                          "n", "degree")
    return model, history, future


# ---------------------------------------------------------------------------
# parent roll-up and cumulative bands
# ---------------------------------------------------------------------------

def parent_rollup(parent_series: DataFrame, child_predictions: DataFrame, parent_key: str,
                  min_rows: int = 14, horizon: int = HORIZON,
                  band_rows: tuple[int, int] = (8, 14)) -> DataFrame:
    """Sum child predictions onto each parent's own dated series and give it one band width.

    ``parent_series``: parent_key, report_date, position, cumulative, daily.
    ``child_predictions``: parent_key, report_date, predicted (history and future).
    The parent's prediction on a date is the children's sum on it (0 if none),
    forced to 0 where the parent's own daily value is 0. One spread from rows
    ``band_rows`` (inclusive) serves every row; bounds are clipped at 0.
    """
    ps = with_series_length(parent_series, parent_key).where(F.col("n") >= min_rows)
    # the last row (position n, the latest date) expands into itself and the future
    # days, so the parent series is read once rather than unioned with its own aggregate
    steps = F.when(F.col("position") == F.col("n"), F.sequence(F.lit(0), F.lit(horizon))).otherwise(
        F.array(F.lit(0)))
    expanded = ps.select(parent_key, "report_date", "position", "cumulative", "daily", "n",
                         F.explode(steps).alias("_step"))
    own = F.col("_step") == 0
    rows = expanded.select(
        parent_key, F.date_add("report_date", F.col("_step")).alias("report_date"),
        (F.col("position") + F.col("_step")).cast("long").alias("position"),
        F.when(own, F.col("cumulative")).cast("long").alias("cumulative"),
        F.when(own, F.col("daily")).cast("long").alias("daily"), F.col("n").cast("long").alias("n"))
    sums = child_predictions.groupBy(parent_key, "report_date").agg(F.sum("predicted").alias("_sum"))
    joined = rows.join(sums, [parent_key, "report_date"], "left")
    pred = F.when(F.col("daily") == 0, F.lit(0)).otherwise(F.coalesce(F.col("_sum"), F.lit(0))).cast("long")
    joined = joined.withColumn("predicted", pred)
    lo, hi = band_rows
    sq = F.when(F.col("position").between(lo, hi), F.pow((F.col("daily") - F.col("predicted")).cast("double"), 2))
    # a window over the parent (its days plus the horizon) instead of an aggregate joined back
    out = joined.withColumn("s", residual_sd(F.sum(sq).over(Window.partitionBy(parent_key))))
    return out.select(parent_key, "report_date", "position", F.col("cumulative").alias("actual_cumulative"),
                      F.col("daily").alias("actual_daily"), "predicted",
                      *[c.alias(name) for name, c in error_bands(F.col("predicted"), F.col("s"), True).items()], "n")


def cumulative_bands(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Running total of predictions with standard-error-of-prediction bands.

    ``rows``: keys, position, predicted, actual_cumulative (null on future rows)
    and ``n`` (history length). ``C(x)`` sums predictions up to ``x`` without the
    opening level. With ``SSE = sum (c - C)^2`` over history,
    ``se(x) = round(sqrt(SSE/(n-2)) * sqrt(1 + 1/n + (x - (n+1)/2)^2 / (n (n^2-1) / 12)))``.
    """
    w = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = rows.withColumn("predicted_cumulative", F.sum("predicted").over(w).cast("long"))
    hist_sq = F.when(F.col("position") <= F.col("n"),
                     F.pow((F.col("actual_cumulative") - F.col("predicted_cumulative")).cast("double"), 2))
    run = run.withColumn("_sse", F.sum(hist_sq).over(Window.partitionBy(*keys)))
    n = F.col("n").cast("double")
    x = F.col("position").cast("double")
    lever = F.lit(1.0) + F.lit(1.0) / n + F.pow(x - (n + 1) / 2, 2) / (n * (n * n - 1) / 12)
    se = F.bround(F.sqrt(F.col("_sse") / (n - 2)) * F.sqrt(lever), 0).cast("long")
    run = run.withColumn("_se", se)
    out = {}
    for k in BAND_WIDTHS:
        c = F.col("predicted_cumulative")
        out[f"cumulative_lower_{k}"] = F.greatest(F.lit(0).cast("long"), c - F.lit(k) * F.col("_se")).cast("long")
        out[f"cumulative_upper_{k}"] = F.greatest(F.lit(0).cast("long"), c + F.lit(k) * F.col("_se")).cast("long")
    return run.withColumns(out).drop("_sse", "_se")
