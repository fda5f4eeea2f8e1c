"""Replays a trend forecast at earlier cutoffs and scores it against what followed.

A fit over the first ``m`` rows of a series needs only the sums of ``y * x**k``
over those rows. They run along the series, so one pass gives the fits at every
cutoff: nothing is fitted anew, and no row is copied for each cutoff that
includes it. The sums are exact whole numbers; only the coefficients made from
them are rounded, so each cutoff gives the forecast of a run on its rows alone.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.forecast import (BAND_WIDTHS, CANDIDATE_DEGREES, HOLDOUT, HORIZON, MAX_DEGREE, MIN_ROWS, basis_columns, best_degree,
                                         error_bands, fit_value, holdout_error, residual_sd, round_forecast, with_series_length)

EXACT = "decimal(38,0)"


def _product(*factors: Column) -> Column:
    out = factors[0].cast(EXACT)
    for f in factors[1:]:
        out = (out * f.cast(EXACT)).cast(EXACT)
    return out


def moment_coefficients(moments: list[Column], n: Column) -> list[Column]:
    """Coefficients on the Gram polynomials of the grid ``1..n``, from the exact sums of ``y * x**k`` over it."""
    shift = -(n + 1)
    n = n.cast("double")
    centred = []
    for k in range(MAX_DEGREE + 1):
        # the sum of y * (2x - (n + 1))**k, still a whole number
        terms = [_product(F.lit(comb(k, j) * 2**j), moments[j], *[shift] * (k - j)) for j in range(k + 1)]
        total = terms[0]
        for term in terms[1:]:
            total = (total + term).cast(EXACT)
        centred.append(total.cast("double") / F.lit(float(2**k)))
    # the factor by which each polynomial's squared norm exceeds the one before is also that of the recurrence
    ratio = [None] + [F.lit(float(k * k)) * (n * n - F.lit(float(k * k))) / F.lit(float(4 * (4 * k * k - 1))) for k in range(1, MAX_DEGREE + 1)]
    sums, norm, out = [centred, centred[1:]], n, [centred[0] / n]
    for k in range(1, MAX_DEGREE + 1):
        # sums[k][j] is the sum of y * P_k * t**j
        norm = norm * ratio[k]
        out.append(F.try_divide(sums[k][0], norm))
        sums.append([a - ratio[k] * b for a, b in zip(sums[k][1:], sums[k - 1])])
    return out


def backtest(series: DataFrame, key: str, holdout: int = HOLDOUT, horizon: int = HORIZON, min_rows: int = MIN_ROWS,
             degrees: tuple[int, ...] = CANDIDATE_DEGREES) -> DataFrame:
    """One row per key and cutoff: how a forecast from the rows up to the cutoff fared on the ``horizon`` rows after it.

    Cutoffs lie ``horizon`` rows apart, the last one ``horizon`` rows before
    the end, and leave at least ``min_rows`` rows. ``degree`` is the one chosen
    there; ``predicted_total`` and ``actual_total`` add up the rows after it,
    ``absolute_error`` their differences, and ``within_k`` counts the rows
    inside the band of ``k`` spreads. Shorter series give no rows.
    """
    order = Window.partitionBy(key).orderBy("position")
    x, y = F.col("position"), F.col("daily")
    s = with_series_length(series, key).where(F.col("n") >= min_rows + horizon)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    s = s.select(key, "n", "position",
                 F.collect_list(y).over(order.rowsBetween(1 - holdout, 0)).alias("_tail"),
                 F.collect_list(y).over(order.rowsBetween(1, horizon)).alias("_next"),
                 *[F.sum(_product(y, *[x] * k)).over(so_far).alias(f"_m{k}") for k in range(MAX_DEGREE + 1)])
    s = s.withColumns({f"_e{k}": F.lag(f"_m{k}", holdout).over(order) for k in range(MAX_DEGREE + 1)})
    s = s.where((x >= min_rows) & (x <= F.col("n") - horizon) & ((F.col("n") - x) % horizon == 0))
    trained, whole = (moment_coefficients([F.col(f"{m}{k}") for k in range(MAX_DEGREE + 1)], n) for m, n in (("_e", x - holdout), ("_m", x)))
    cuts = s.select(key, x.alias("cutoff"), "_tail", "_next", *[c.alias(f"_t{k}") for k, c in enumerate(trained)], *[c.alias(f"_c{k}") for k, c in enumerate(whole)])

    # the rows up to the cutoff that choose the degree and give the spread
    cutoff, coefficients = F.col("cutoff"), [f"_c{k}" for k in range(MAX_DEGREE + 1)]
    tail = cuts.select("*", F.posexplode("_tail").alias("_i", "_y")).drop("_tail")
    at = cutoff - holdout + 1 + F.col("_i")
    tail = tail.withColumns(basis_columns(at, cutoff - holdout, "_q") | basis_columns(at, cutoff, "_v"))
    alike = Window.partitionBy(key, "cutoff")
    tail = tail.withColumns({f"_err{d}": holdout_error(round_forecast(fit_value("_t", "_q", d)), F.col("_y"), F.col("_i") + 1) for d in degrees} |
                            {f"_off{d}": F.pow((F.col("_y") - round_forecast(fit_value("_c", "_v", d))).cast("double"), 2) for d in degrees})
    best = best_degree({d: F.sum(f"_err{d}").over(alike) for d in degrees})
    off = F.create_map(*[x for d in degrees for x in (F.lit(d), F.sum(f"_off{d}").over(alike))])
    chosen = tail.select(key, "cutoff", "_next", "_i", *coefficients, best["degree"].alias("degree"), off.alias("_off")).where("_i = 0")

    ahead = chosen.select(key, "cutoff", "degree", *coefficients, residual_sd(F.element_at("_off", F.col("degree"))).alias("_s"), F.posexplode("_next").alias("_i", "_y"))
    ahead = ahead.withColumns(basis_columns(cutoff + 1 + F.col("_i"), cutoff, "_v"))
    ahead = ahead.withColumn("_p", round_forecast(fit_value("_c", "_v", F.col("degree"))))
    ahead = ahead.withColumns(error_bands(F.col("_p"), F.col("_s"), False))
    inside = [F.count_if(F.col("_y").between(F.col(f"lower_{k}"), F.col(f"upper_{k}"))).cast("int").alias(f"within_{k}") for k in BAND_WIDTHS]
    return ahead.groupBy(key, "cutoff", "degree").agg(F.sum("_p").alias("predicted_total"), F.sum("_y").alias("actual_total"),
                                                      F.sum(F.abs(F.col("_p") - F.col("_y"))).alias("absolute_error"), *inside)
