"""DuckDB reference queries used to test the two-Gaussian jobs. EM fitting is implemented as a recursive CTE."""

from tillwise.plans.features_sql import TICKET_FEATURES

_PARAMETER_COLUMNS = "u0, u1, std0, std1, alpha"
_VALID_START_PREDICATE = "coalesce(isfinite(u0 + u1 + std0 + std1 + alpha) AND least(std0, std1, alpha) > 0 AND alpha < 1, false)"
_FINITE_READINGS = "(SELECT * FROM readings WHERE isfinite(x))"
_VALID_TRIALS = f"(SELECT * FROM trial_starts WHERE {_VALID_START_PREDICATE})"
_M_STEP_EXPRS = """
    sum(gamma0 * x) / sum(gamma0), sum(gamma * x) / sum(gamma),
    greatest(sqrt(sum(gamma0 * pow(x - u0, 2)) / sum(gamma0)), 1e-6),
    greatest(sqrt(sum(gamma * pow(x - u1, 2)) / sum(gamma)), 1e-6),
    avg(gamma)
"""
_NOT_COLLAPSED = "least(sum(gamma0), sum(gamma)) >= 1e-6"
_RELATIVE_CHANGE = (
    "abs(sum(log_density) - previous) / if(previous = 0, 1, abs(previous))"
)


def scoring_query(relation: str) -> str:
    """Build SQL that adds the log density and responsibilities to a relation with ``x`` and the five parameters."""
    return f"""
        SELECT *, greatest(term0, term1) + ln(1 + exp(-abs(term1 - term0))) AS log_density,
               1 / (1 + exp(term0 - term1)) AS gamma, 1 / (1 + exp(term1 - term0)) AS gamma0
        FROM (
            SELECT *,
                   -pow((x - u0) / std0, 2) / 2 - ln(std0 * sqrt(2 * pi())) AS log_f0, ln(1 - alpha) + log_f0 AS term0,
                   -pow((x - u1) / std1, 2) / 2 - ln(std1 * sqrt(2 * pi())) AS log_f1, ln(alpha) + log_f1 AS term1
            FROM {relation}
        )
    """


def _fits(values_query: str, initial_params_query: str) -> str:
    """Build the CTEs ``trace`` (all EM iterations on ``x`` per ``fit``) and ``fitted`` (the final iteration of each)."""
    return f"""
        WITH RECURSIVE sample AS ({values_query}),
        steps(fit, iteration, {_PARAMETER_COLUMNS}, previous) AS (
            SELECT fit, 0, {_PARAMETER_COLUMNS}, NULL::DOUBLE FROM ({initial_params_query})
            UNION ALL
            SELECT fit, iteration + 1, {_M_STEP_EXPRS}, sum(log_density)
            FROM ({scoring_query("steps JOIN sample USING (fit)")}) WHERE iteration < 10
            GROUP BY fit, iteration, previous HAVING {_NOT_COLLAPSED} AND coalesce({_RELATIVE_CHANGE} >= 1e-6, true)
        ),
        trace AS (
            SELECT fit, iteration, {_PARAMETER_COLUMNS}, previous, count(*) AS n, sum(log_density) AS log_likelihood,
                   {_RELATIVE_CHANGE} AS relative_change, coalesce(relative_change < 1e-6, false) AS converged
            FROM ({scoring_query("steps JOIN sample USING (fit)")}) GROUP BY fit, iteration, {_PARAMETER_COLUMNS}, previous
        ),
        fitted AS (
            SELECT *, iteration AS iterations,
                   CASE WHEN converged THEN 'converged' WHEN iteration = 10 THEN 'capped' ELSE 'collapsed' END AS status
            FROM trace QUALIFY iteration = max(iteration) OVER (PARTITION BY fit)
        )
    """


def _flush_to_zero(expr: str) -> str:
    return f"if({expr} < 1e-300, 0, {expr})"


_SINGLE_FIT = _fits(
    f"SELECT 0 AS fit, x FROM {_FINITE_READINGS}",
    "SELECT 0 AS fit, 15e0 AS u0, 1e0 AS u1, 1e0 AS std0, 1e0 AS std1, 0.25e0 AS alpha",
)

READINGS_WITH_STARTS = f"""(
    SELECT reading_id, series_id, measured_at, if(isfinite(x), x, NULL) AS x, s.alpha IS NOT NULL AS own_start,
           coalesce(u0, 15) AS u0, coalesce(u1, 1) AS u1, coalesce(std0, 1) AS std0, coalesce(std1, 1) AS std1,
           coalesce(alpha, 0.25) AS alpha
    FROM readings LEFT JOIN (SELECT * FROM series_starts WHERE {_VALID_START_PREDICATE}) s USING (series_id)
)"""

COLUMN_FIT = f"""{_SINGLE_FIT}
    SELECT n, iterations, status, {_PARAMETER_COLUMNS}, if(converged, previous, log_likelihood) AS log_likelihood FROM fitted
"""

PARAMETER_TRACE = f"{_SINGLE_FIT} SELECT iteration, {_PARAMETER_COLUMNS}, log_likelihood, relative_change, converged FROM trace"

GAMMA_TRACE = f"""{_SINGLE_FIT}
    SELECT reading_id, iteration + 1 AS iteration, {_flush_to_zero("gamma")} AS gamma
    FROM ({scoring_query(f"{_FINITE_READINGS}, steps")}) used WHERE used.iteration < (SELECT iterations FROM fitted)
"""

CLASSIFIED_SERIES = f"""{_SINGLE_FIT}
    SELECT series_id, count(*) FILTER (gamma <= 0.5) AS n0, count(*) FILTER (gamma > 0.5) AS n1,
           count(*) FILTER (gamma IS NULL) AS skipped,
           avg(x) FILTER (gamma <= 0.5) AS mean0, avg(x) FILTER (gamma > 0.5) AS mean1, avg(gamma) AS mean_gamma
    FROM readings LEFT JOIN (SELECT reading_id, gamma FROM ({scoring_query(f"{_FINITE_READINGS}, fitted")})) USING (reading_id)
    WHERE series_id IS NOT NULL GROUP BY series_id
"""

READING_SCORES = f"""
    SELECT reading_id, own_start, {_flush_to_zero("exp(log_f0)")} AS f0, {_flush_to_zero("exp(log_f1)")} AS f1, log_density,
           {_flush_to_zero("gamma")} AS gamma
    FROM ({scoring_query(READINGS_WITH_STARTS)})
"""

_SERIES_STARTS = f"SELECT DISTINCT series_id AS fit, own_start, {_PARAMETER_COLUMNS} FROM {READINGS_WITH_STARTS}"

SERIES_FITS = f"""{_fits(f"SELECT series_id AS fit, x FROM {_FINITE_READINGS}", _SERIES_STARTS)}
    SELECT fit AS series_id, own_start, n, iterations, status, {_PARAMETER_COLUMNS}, log_likelihood
    FROM fitted JOIN (SELECT fit, own_start FROM ({_SERIES_STARTS})) USING (fit)
"""

TRIAL_LIKELIHOODS = f"""
    SELECT *, max(log_likelihood) OVER () - log_likelihood AS gap FROM (
        SELECT trial_id, {_VALID_START_PREDICATE} AS usable, (SELECT count(*) FROM {_FINITE_READINGS}) AS n,
               if({_VALID_START_PREDICATE}, coalesce(total, 0), NULL) AS log_likelihood
        FROM trial_starts LEFT JOIN (
            SELECT trial_id, sum(log_density) AS total FROM ({scoring_query(f"{_FINITE_READINGS}, {_VALID_TRIALS}")}) GROUP BY trial_id
        ) USING (trial_id)
    )
"""

TRIAL_UPDATES = f"""
    SELECT * FROM (
        SELECT trial_id, sum(gamma0), sum(gamma), {_M_STEP_EXPRS}
        FROM ({scoring_query(f"{_FINITE_READINGS}, {_VALID_TRIALS}")}) GROUP BY trial_id HAVING {_NOT_COLLAPSED}
    ) updates(trial_id, weight0, weight1, {_PARAMETER_COLUMNS})
"""

_FIT_PER_TRIAL = _fits(
    f"SELECT trial_id AS fit, x FROM {_FINITE_READINGS}, {_VALID_TRIALS}",
    f"SELECT trial_id AS fit, * FROM {_VALID_TRIALS}",
)

TRIAL_FITS = f"""{_FIT_PER_TRIAL}
    SELECT trial_id, coalesce(status, 'unusable') AS status, iterations, {_PARAMETER_COLUMNS}, log_likelihood,
           trial_id IS NOT DISTINCT FROM (
               SELECT min(fit) FROM fitted
               WHERE log_likelihood >= (SELECT max(log_likelihood) - 1e-9 * abs(max(log_likelihood)) FROM fitted)
           ) AS best
    FROM (SELECT trial_id FROM trial_starts) LEFT JOIN fitted ON trial_id = fit WHERE EXISTS {_FINITE_READINGS}
"""

_PEAK_HOURS_FITS = _fits(
    f"SELECT location AS fit, hour + minute(order_timestamp) / 60 AS x FROM ({TICKET_FEATURES})",
    "SELECT DISTINCT fit, 19e0 AS u0, 12e0 AS u1, 2e0 AS std0, 2e0 AS std1, 0.5e0 AS alpha FROM sample",
)

ORDER_TIME_PEAKS = f"""{_PEAK_HOURS_FITS}
    SELECT fit AS location, n, iterations, status, {_PARAMETER_COLUMNS}, log_likelihood FROM fitted
"""
