"""DuckDB SQL versions of the monitoring queries that have exact results."""

_REQUESTS = "(SELECT DISTINCT * FROM prediction_log)"
_LABELLED = "(SELECT DISTINCT * FROM prediction_log WHERE y_true IS NOT NULL)"
_LABELS = f"(SELECT DISTINCT model_version, unnest([y_true, y_pred]) AS label FROM {_LABELLED})"

CONFUSION_MATRIX = f"""
    SELECT t.model_version, t.label AS true_label, p.label AS predicted_label, count(r.unique_id) AS n,
           n / nullif(sum(n) OVER (PARTITION BY t.model_version, t.label), 0) AS share
    FROM {_LABELS} t JOIN {_LABELS} p USING (model_version)
    LEFT JOIN {_LABELLED} r ON (r.model_version, r.y_true, r.y_pred) = (t.model_version, t.label, p.label)
    GROUP BY t.model_version, t.label, p.label
"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (
        SELECT model_version, coalesce(label::text, 'micro') AS label,
               count(*) FILTER (y_true = l.label AND y_pred = l.label) AS tp,
               count(*) FILTER (y_true <> l.label AND y_pred = l.label) AS fp,
               count(*) FILTER (y_true = l.label AND y_pred <> l.label) AS fn
        FROM {_LABELS} l JOIN {_LABELLED} USING (model_version)
        GROUP BY model_version, ROLLUP (l.label)
    ), scores AS (
        SELECT model_version, label, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
               2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
               tp / greatest(tp + fp + fn, 1) AS jaccard, tp + fn AS support
        FROM counts
    )
    SELECT * FROM scores
    UNION ALL
    SELECT model_version, average,
           weighted_avg(COLUMNS(['precision', 'recall', 'f1', 'f2', 'jaccard']), if(average = 'macro', 1, support)),
           sum(support)::bigint
    FROM (SELECT *, unnest(['macro', 'weighted']) AS average FROM scores WHERE label <> 'micro')
    GROUP BY model_version, average
"""

MODEL_VERSION_SCORECARD = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY model_version ORDER BY y_proba[2] NULLS LAST)
                  + (count(*) OVER (PARTITION BY model_version, y_proba[2]) - 1) / 2 AS midrank,
               y_proba IS NOT NULL AND y_true = 1 AS is_one, y_proba IS NOT NULL AND y_true = 0 AS is_zero
        FROM {_LABELLED}
    )
    SELECT model_version, count(*) AS n, avg((y_pred = y_true)::int) AS accuracy,
           sqrt(accuracy * (1 - accuracy) / n) AS standard_error, count(y_proba) AS n_with_proba,
           avg(-ln(least(greatest(y_proba[y_true + 1], 1e-15), 1 - 1e-15))) FILTER (y_proba IS NOT NULL)
               AS log_loss,
           (avg(midrank) FILTER (is_one) - (count_if(is_one) + 1) / 2) / nullif(count_if(is_zero), 0) AS roc_auc
    FROM ranked GROUP BY model_version
"""

WEEKLY_BUSINESS_IMPACT = f"""
    WITH answers AS (
        SELECT *, date_trunc('week', logged_at)::date AS week_start,
               count(site_version) OVER (PARTITION BY date_trunc('week', logged_at), site_version) AS shown
        FROM {_LABELLED}
    ), weeks AS (
        SELECT week_start, count(*) AS n, avg(y_true) AS churn_rate, avg((y_pred = y_true)::int) AS accuracy,
               churn_rate * 2 * sum(y_true * y_pred) / greatest(sum(y_true + y_pred), 1)
               + (1 - churn_rate) * 2 * sum((1 - y_true) * (1 - y_pred)) / greatest(sum(2 - y_true - y_pred), 1)
                   AS weighted_f1,
               first(site_version ORDER BY shown DESC, site_version) AS site_version
        FROM answers GROUP BY week_start
    )
    SELECT *, row_number() OVER weekly = 1 OR site_version IS DISTINCT FROM lag(site_version) OVER weekly
                  AS version_changed,
           (SELECT nullif(corr(accuracy, churn_rate), 'NaN') FROM weeks w WHERE w.site_version = weeks.site_version)
               AS version_correlation
    FROM weeks WINDOW weekly AS (ORDER BY week_start)
"""


def _distances(period: str, features: str) -> str:
    return f"""(
        WITH samples AS (
            SELECT period, model_version, sample[1] AS feature, sample[2] AS v
            FROM (SELECT {period} AS period, model_version, unnest([{features}]) AS sample FROM {_REQUESTS})
            WHERE v IS NOT NULL
        ), baseline AS (
            SELECT feature, v, count(*) AS n FROM samples WHERE model_version = '0.1' GROUP BY ALL
        ), steps AS (
            SELECT period, feature, v, sum(n) AS n, sum(base_n) AS base_n FROM (
                SELECT period, feature, v, 1 AS n, 0 AS base_n FROM samples
                UNION ALL
                SELECT period, feature, v, 0, n
                FROM (SELECT DISTINCT period, feature FROM samples) JOIN baseline USING (feature)
            ) GROUP BY ALL
        ), areas AS (
            SELECT *, abs(sum(n) OVER upto / sum(n) OVER whole
                          - sum(base_n) OVER upto / nullif(sum(base_n) OVER whole, 0))
                      * (lead(v, 1, v) OVER upto - v) AS area
            FROM steps
            WINDOW whole AS (PARTITION BY period, feature), upto AS (PARTITION BY period, feature ORDER BY v)
        )
        SELECT period, feature, sum(n)::bigint AS n_values, sum(n * v) / sum(n) AS mean,
               sum(base_n * v) / nullif(sum(base_n), 0) AS baseline_mean, sum(area) AS distance
        FROM areas GROUP BY period, feature
    )"""


_INPUT_FEATURES = "('age', age), ('num_streams', num_streams)"
_ALL_FEATURES = f"{_INPUT_FEATURES}, ('y_pred', y_pred), ('y_true', y_true), ('pooled', age), ('pooled', num_streams)"

WEEKLY_DRIFT_REPORT = f"""
    SELECT * RENAME (period AS week_start) FROM {_distances("date_trunc('week', logged_at)::date", _ALL_FEATURES)}
"""

DRIFT_STREAM_WINDOWS = f"""
    SELECT period AS day, feature, n_values, distance FROM {_distances("logged_at::date", _INPUT_FEATURES)}
"""

SERVING_LOAD_REPORT = f"""
    WITH timed AS MATERIALIZED (
        SELECT unique_id, logged_at, model_version,
               CASE WHEN regexp_full_match(runtime, '[0-9][0-9][0-9]+:[0-5][0-9]:[0-5][0-9]')
                    THEN runtime[:-7]::bigint * 3600 + runtime[-5:-4]::int * 60 + runtime[-2:]::int END AS seconds
        FROM {_REQUESTS}
    ), loads AS (
        SELECT a.*, count(*) AS in_flight
        FROM timed a JOIN timed b ON a.model_version = b.model_version
            AND a.logged_at BETWEEN b.logged_at - to_seconds(coalesce(b.seconds, 0)) AND b.logged_at
        GROUP BY ALL
    )
    SELECT logged_at::date AS day, model_version, count(*) AS n_requests, count(seconds) AS n_timed,
           avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds,
           max(in_flight) AS peak_in_flight
    FROM loads GROUP BY ALL
"""
