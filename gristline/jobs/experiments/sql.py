"""DuckDB SQL versions of the experiment queries. DuckDB has no built-in functions for their tail probabilities."""

AGE_DENSITY_CURVES = """
    WITH ages AS (
        SELECT DISTINCT unique_id, country, age AS v FROM prediction_log WHERE age IS NOT NULL
    ), grid AS (
        SELECT country, unnest(range(40))::int AS point, low, high, bandwidth FROM (
            SELECT country, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
            FROM ages GROUP BY country HAVING low < high
        )
    ), curves AS (
        SELECT country, point, low + point * (high - low) / 39 AS age, bandwidth,
               avg(exp(-pow((low + point * (high - low) / 39 - v) / bandwidth, 2) / 2))
                   / (bandwidth * sqrt(2 * pi())) AS density
        FROM grid JOIN ages USING (country) GROUP BY country, point, low, high, bandwidth
    )
    SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
"""

SITE_BINOMIAL_TESTS = """
    WITH trials AS (
        SELECT site_version, country, count(*) AS n, sum(y_true)::bigint AS k
        FROM (SELECT DISTINCT * FROM prediction_log)
        WHERE y_true IS NOT NULL AND site_version IS NOT NULL AND country IS NOT NULL GROUP BY ALL
    ), outcomes AS (
        SELECT *, exp(lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * ln(0.12) + (n - j) * ln(0.88)) AS p
        FROM (SELECT *, unnest(range(n + 1)) AS j FROM trials)
    )
    SELECT site_version, country, n, k, 0.12::double * n AS expected, sqrt(n * 0.12 * 0.88) AS sd,
           sum(p) FILTER (p <= observed * (1 + 1e-7)) AS p_exact, sum(p) FILTER (j <= k) AS p_lower,
           (abs(k - expected) - 0.5) / sd AS z
    FROM (SELECT *, max(p) FILTER (j = k) OVER (PARTITION BY site_version, country) AS observed FROM outcomes)
    GROUP BY site_version, country, n, k
"""

MARKET_T_STATISTICS = """
    WITH groups AS (
        SELECT measure, country, count(*) AS n, avg(v) AS mean, var_samp(v) AS s2
        FROM (UNPIVOT (SELECT DISTINCT * FROM prediction_log) ON age, num_streams INTO NAME measure VALUE v)
        GROUP BY ALL HAVING n >= 2
    ), pairs AS (
        SELECT measure, a.country AS country_a, b.country AS country_b, unnest(['pooled', 'welch']) AS method,
               a.n AS n_a, b.n AS n_b, a.mean - b.mean AS mean_difference, a.s2 / a.n AS e_a, b.s2 / b.n AS e_b,
               ((a.n - 1) * a.s2 + (b.n - 1) * b.s2) / (a.n + b.n - 2) AS pooled
        FROM groups a JOIN groups b USING (measure) WHERE a.country < b.country
    )
    SELECT * EXCLUDE (e_a, e_b, pooled),
           mean_difference / sqrt(nullif(if(method = 'welch', e_a + e_b, pooled / n_a + pooled / n_b), 0)) AS t,
           CASE WHEN pooled = 0 THEN NULL WHEN method = 'pooled' THEN n_a + n_b - 2
                ELSE (e_a + e_b) ** 2 / (e_a ** 2 / (n_a - 1) + e_b ** 2 / (n_b - 1)) END AS df
    FROM pairs
"""
