"""Reference SQL (DuckDB dialect) for the forecast jobs whose result is fully fixed.

Each constant reads the input tables as views named after them and states the
job's result independently of the DataFrame code: windows and plain sums in
place of the operator library.
"""

from __future__ import annotations


def _basis(x: str, n: str) -> str:
    """Gram polynomials P0..P5 at ``x`` for the grid 1..``n`` as select items."""
    x, n = f"({x})", f"({n})"
    return f"""
        {x}::DOUBLE - ({n}::DOUBLE + 1) / 2 AS t,
        1.0 AS p0,
        t AS p1,
        t * p1 - ({n}::DOUBLE * {n} - 1) / 12 * p0 AS p2,
        t * p2 - 4 * ({n}::DOUBLE * {n} - 4) / 60 * p1 AS p3,
        t * p3 - 9 * ({n}::DOUBLE * {n} - 9) / 140 * p2 AS p4,
        t * p4 - 16 * ({n}::DOUBLE * {n} - 16) / 252 * p3 AS p5"""


def _fit(degree: str) -> str:
    terms = " + ".join(f"CASE WHEN {degree} >= {k} THEN c{k} * p{k} ELSE 0 END" for k in range(6))
    return f"({terms})"


def _coefs() -> str:
    return ", ".join(f"sum(y * p{k}) / sum(p{k} * p{k}) AS c{k}" for k in range(6))


DISTRICT_SERIES_CTE = """
latest AS (
    SELECT district, report_date, deceased,
           row_number() OVER (PARTITION BY district, report_date
                              ORDER BY loaded_at DESC, deceased DESC) AS pick
    FROM district_reports WHERE deceased IS NOT NULL),
series AS (
    SELECT district, report_date,
           row_number() OVER (PARTITION BY district ORDER BY report_date) AS position,
           deceased AS cumulative,
           coalesce(deceased - lag(deceased) OVER (PARTITION BY district ORDER BY report_date), 0) AS daily
    FROM latest WHERE pick = 1),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY district) AS n FROM series)"""

DISTRICT_SERIES_SQL = f"""
WITH {DISTRICT_SERIES_CTE}
SELECT district, report_date, position, cumulative, daily FROM series
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {DISTRICT_SERIES_CTE}
SELECT district, report_date, position, daily, position > n - 7 AS is_test FROM sized
"""

POLY_TREND_FIT_SQL = f"""
WITH {DISTRICT_SERIES_CTE},
based AS (SELECT district, n, position, daily::DOUBLE AS y, {_basis('position', 'n')} FROM sized WHERE n >= 6),
coefs AS (SELECT district, {_coefs()} FROM based GROUP BY district),
degrees AS (SELECT unnest([2, 3, 4, 5]) AS degree)
SELECT b.district, d.degree::INTEGER AS degree, b.position, {_fit('d.degree')} AS fitted
FROM based b JOIN coefs USING (district), degrees d
"""

def _degree_cte(series_cte: str) -> str:
    return f"""
{series_cte},
train AS (
    SELECT district, daily::DOUBLE AS y, {_basis('position', 'n - 7')}
    FROM sized WHERE n >= 13 AND position <= n - 7),
train_coefs AS (SELECT district, {_coefs()} FROM train GROUP BY district),
test AS (
    SELECT s.district, s.n, s.daily AS y, s.position - (s.n - 7) AS i, c.*, {_basis('s.position', 's.n - 7')}
    FROM sized s JOIN train_coefs c USING (district)
    WHERE s.n >= 13 AND s.position > s.n - 7),
errors AS (
    SELECT district, n, CASE WHEN i <= 4 THEN 1 ELSE 2 END AS w,
           {", ".join(f"CASE WHEN y = 0 THEN 0 ELSE round_even(100.0 * (round_even(round_even({_fit(str(d))}, 6), 0) - y) / y, 0) END AS e{d}" for d in (2, 3, 4, 5))}
    FROM test),
scores AS (
    SELECT district, n, {", ".join(f"sum(w * abs(e{d}))::BIGINT AS s{d}" for d in (2, 3, 4, 5))}
    FROM errors GROUP BY district, n),
chosen AS (
    SELECT district, n,
           (CASE WHEN s2 <= least(s3, s4, s5) THEN 2 WHEN s3 <= least(s4, s5) THEN 3
                 WHEN s4 <= s5 THEN 4 ELSE 5 END)::INTEGER AS degree,
           least(s2, s3, s4, s5)::BIGINT AS score
    FROM scores)"""


DEGREE_CHOICE_CTE = _degree_cte(DISTRICT_SERIES_CTE)

DEGREE_CHOICE_SQL = f"""
WITH {DEGREE_CHOICE_CTE}
SELECT district, n, degree, score FROM chosen
"""

def _refit_cte(series_cte: str) -> str:
    return f"""
{_degree_cte(series_cte)},
full_rows AS (
    SELECT s.district, s.daily::DOUBLE AS y, {_basis('s.position', 's.n')}
    FROM sized s WHERE s.n >= 13),
full_coefs AS (
    SELECT f.district, ch.degree, ch.n, max(lastd.last_date) AS last_date, {_coefs()}
    FROM full_rows f JOIN chosen ch USING (district)
    JOIN (SELECT district, max(report_date) AS last_date FROM series GROUP BY district) lastd USING (district)
    GROUP BY f.district, ch.degree, ch.n),
hist AS (
    SELECT s.district, s.report_date, s.position, s.cumulative, s.daily,
           round_even(round_even({_fit('fc.degree')}, 6), 0)::BIGINT AS r
    FROM (SELECT *, {_basis('position', 'n')} FROM sized WHERE n >= 13) s JOIN full_coefs fc USING (district)),
spread AS (
    SELECT district, floor(sqrt(sum(CASE WHEN position > n - 7 THEN (daily - r)::DOUBLE ^ 2 END) / 6))::BIGINT AS s
    FROM (SELECT h.*, fc.n FROM hist h JOIN full_coefs fc USING (district)) GROUP BY district)"""


REFIT_CTE = _refit_cte(DISTRICT_SERIES_CTE)

def _future_cte() -> str:
    return f"""
steps AS (SELECT unnest(range(1, 15)) AS step),
fut AS (
    SELECT fc.*, st.step, fc.n + st.step AS position, fc.last_date + st.step::INTEGER AS report_date
    FROM full_coefs fc, steps st),
fut_based AS (SELECT *, {_basis('position', 'n')} FROM fut),
pred AS (
    SELECT district, position::BIGINT AS position, report_date::DATE AS report_date,
           round_even(round_even({_fit('degree')}, 6), 0)::BIGINT AS predicted
    FROM fut_based)"""


def _forecast_14d(series_cte: str, key_out: str = "district", date_out: str = "report_date") -> str:
    return f"""
WITH {_refit_cte(series_cte)},
{_future_cte()}
SELECT p.district AS {key_out}, p.position, p.report_date AS {date_out}, p.predicted,
       p.predicted - sp.s AS lower_1, p.predicted + sp.s AS upper_1,
       p.predicted - 2 * sp.s AS lower_2, p.predicted + 2 * sp.s AS upper_2
FROM pred p JOIN spread sp USING (district)
"""


FORECAST_14D_SQL = _forecast_14d(DISTRICT_SERIES_CTE)

HISTORY_BANDS_SQL = f"""
WITH {REFIT_CTE},
clipped AS (SELECT *, greatest(0, r) AS predicted FROM hist),
banded AS (
    SELECT *, CASE WHEN position >= 8 THEN floor(sqrt(sum((daily - predicted)::DOUBLE ^ 2) OVER (
                  PARTITION BY district ORDER BY position ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 6))::BIGINT
              END AS s
    FROM clipped)
SELECT district, report_date, position, cumulative AS actual_cumulative, daily AS actual_daily, predicted,
       CASE WHEN s IS NOT NULL THEN greatest(0, predicted - s) END AS lower_1,
       CASE WHEN s IS NOT NULL THEN greatest(0, predicted + s) END AS upper_1,
       CASE WHEN s IS NOT NULL THEN greatest(0, predicted - 2 * s) END AS lower_2,
       CASE WHEN s IS NOT NULL THEN greatest(0, predicted + 2 * s) END AS upper_2
FROM banded
"""

EVENT_SERIES_CTE = """
ev AS (SELECT event_type, ts::DATE AS day FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL),
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM ev),
types AS (SELECT DISTINCT event_type FROM ev),
grid AS (SELECT t.event_type, unnest(range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
         FROM types t, bounds b),
cnt AS (SELECT event_type, day, count(*) AS c FROM ev GROUP BY ALL),
cum AS (SELECT g.event_type AS district, g.day AS report_date,
               sum(coalesce(c.c, 0)) OVER (PARTITION BY g.event_type ORDER BY g.day
                                           ROWS UNBOUNDED PRECEDING)::BIGINT AS cumulative
        FROM grid g LEFT JOIN cnt c USING (event_type, day)),
series AS (
    SELECT district, report_date, row_number() OVER (PARTITION BY district ORDER BY report_date) AS position,
           cumulative,
           coalesce(cumulative - lag(cumulative) OVER (PARTITION BY district ORDER BY report_date), 0) AS daily
    FROM cum),
sized AS (SELECT *, count(*) OVER (PARTITION BY district) AS n FROM series)"""

DAILY_EVENT_FORECAST_SQL = _forecast_14d(EVENT_SERIES_CTE, "event_type", "day")

_STATE_ROWS = f"""
WITH {REFIT_CTE},
{_future_cte()},
preds AS (SELECT district, report_date, greatest(0, r) AS predicted FROM hist
          UNION ALL SELECT district, report_date, predicted FROM pred),
dstate AS (SELECT DISTINCT district, state FROM district_reports WHERE deceased IS NOT NULL),
child AS (SELECT ds.state, p.report_date, sum(p.predicted) AS psum FROM preds p JOIN dstate ds USING (district)
          GROUP BY ALL),
sl AS (SELECT state, deceased,
              CASE WHEN regexp_matches(row_label, '^[0-9]{{1,2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)$')
                   THEN try_strptime(row_label || '-2026', '%d-%b-%Y')::DATE END AS d FROM state_reports),
sd AS (SELECT state, d AS report_date, max(deceased) AS c FROM sl WHERE d IS NOT NULL AND deceased IS NOT NULL
       GROUP BY ALL),
ss AS (SELECT state, report_date, row_number() OVER w AS position, c AS cumulative,
              coalesce(c - lag(c) OVER w, 0) AS daily FROM sd WINDOW w AS (PARTITION BY state ORDER BY report_date)),
sn AS (SELECT *, count(*) OVER (PARTITION BY state) AS n FROM ss),
srows AS (SELECT state, report_date, position, cumulative, daily, n FROM sn WHERE n >= 14
          UNION ALL
          SELECT state, (max(report_date) + st.step::INTEGER)::DATE, max(n) + st.step, NULL, NULL, max(n)
          FROM sn, range(1, 15) st(step) WHERE n >= 14 GROUP BY state, st.step),
sp AS (SELECT r.*, (CASE WHEN r.daily = 0 THEN 0 ELSE coalesce(c.psum, 0) END)::BIGINT AS predicted
       FROM srows r LEFT JOIN child c USING (state, report_date)),
sspread AS (SELECT state, floor(sqrt(sum(CASE WHEN position BETWEEN 8 AND 14
                                              THEN (daily - predicted)::DOUBLE ^ 2 END) / 6))::BIGINT AS s
            FROM sp GROUP BY state),
state_rows AS (
    SELECT state, report_date, position::BIGINT AS position, cumulative AS actual_cumulative,
           daily AS actual_daily, predicted,
           CASE WHEN s IS NOT NULL THEN greatest(0, predicted - s) END AS lower_1,
           CASE WHEN s IS NOT NULL THEN greatest(0, predicted + s) END AS upper_1,
           CASE WHEN s IS NOT NULL THEN greatest(0, predicted - 2 * s) END AS lower_2,
           CASE WHEN s IS NOT NULL THEN greatest(0, predicted + 2 * s) END AS upper_2, n
    FROM sp JOIN sspread USING (state))"""

STATE_ROLLUP_SQL = _STATE_ROWS + """
SELECT state, report_date, position, actual_cumulative, actual_daily, predicted, lower_1, upper_1, lower_2, upper_2
FROM state_rows
"""

CUMULATIVE_BANDS_SQL = _STATE_ROWS + """,
dn AS (SELECT district, max(n) AS n FROM full_coefs GROUP BY district),
all_rows AS (
    SELECT 'district' AS level, h.district AS series, h.position, h.report_date, greatest(0, h.r) AS predicted,
           h.cumulative AS actual, dn.n FROM hist h JOIN dn USING (district)
    UNION ALL
    SELECT 'district', p.district, p.position, p.report_date, p.predicted, NULL, dn.n FROM pred p JOIN dn USING (district)
    UNION ALL
    SELECT 'state', state, position, report_date, predicted, actual_cumulative, n FROM state_rows),
run AS (SELECT *, sum(predicted) OVER (PARTITION BY level, series ORDER BY position ROWS UNBOUNDED PRECEDING) AS cc
        FROM all_rows),
sse AS (SELECT *, sum(CASE WHEN position <= n THEN (actual - cc)::DOUBLE ^ 2 END)
                    OVER (PARTITION BY level, series) AS e FROM run),
se AS (SELECT *, round_even(sqrt(e / (n - 2)) * sqrt(1 + 1 / n::DOUBLE
                 + (position - (n + 1) / 2.0) ^ 2 / (n * (n::DOUBLE * n - 1) / 12)), 0)::BIGINT AS sev FROM sse)
SELECT level, series, position::BIGINT AS position, report_date, cc::BIGINT AS predicted_cumulative,
       greatest(0, cc - sev)::BIGINT AS cumulative_lower_1, greatest(0, cc + sev)::BIGINT AS cumulative_upper_1,
       greatest(0, cc - 2 * sev)::BIGINT AS cumulative_lower_2, greatest(0, cc + 2 * sev)::BIGINT AS cumulative_upper_2
FROM se
"""

DISTRICT_SERIES_CONFLICTS_SQL = """
SELECT district, report_date, min(deceased) AS min_value, max(deceased) AS max_value,
       count(DISTINCT deceased) AS distinct_values
FROM district_reports WHERE deceased IS NOT NULL GROUP BY district, report_date HAVING count(DISTINCT deceased) > 1
"""
