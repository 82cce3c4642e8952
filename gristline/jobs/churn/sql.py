"""DuckDB SQL equivalents of the churn queries that have exact results."""


def _status_sql(events: str) -> str:
    return f"""(
        SELECT customer_id, stream_date AS last_date, num_streams,
               CASE WHEN subscription_stopped = 1 THEN 0 ELSE 1 END AS is_subscriber
        FROM (SELECT *, count(stream_id) OVER (PARTITION BY customer_id) AS num_streams FROM {events})
        WHERE num_streams > 0
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stream_date DESC NULLS LAST, event_no) = 1
    )"""


_PROFILES = """(
    WITH people AS (
        SELECT *, try_cast(split_part(dob, '/', 3) AS int) AS yy,
               CASE WHEN yy < 20 THEN 2000 ELSE 1900 END + yy AS born
        FROM subscribers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
    ), plans AS (
        SELECT customer_id, arg_min(invoice_item, invoice_id) AS subscriber_type
        FROM invoices WHERE invoice_item IS NOT NULL GROUP BY customer_id
    )
    SELECT customer_id, country_name, subscriber_type, first_name || ' ' || last_name AS customer_name,
           CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 AND try_strptime(dob[:-3] || born, '%m/%d/%Y') IS NOT NULL THEN 2020 - born END AS age
    FROM people JOIN plans USING (customer_id)
)"""
_CUSTOMERS = f"{_PROFILES} JOIN {_status_sql('stream_events')} USING (customer_id)"

CHURN_TABLE_INGEST = f"""
    SELECT customer_id, country_name, age, customer_name, is_subscriber, subscriber_type, num_streams
    FROM {_CUSTOMERS}
"""

CHURN_TABLE_STREAM = f"""
    SELECT customer_id, country_name, subscriber_type, last_date, is_subscriber, num_streams FROM {_CUSTOMERS}
"""

CHURN_TARGET_APPEND = f"""
    WITH halves AS (
        SELECT *, row_number() OVER (ORDER BY event_no) <= round_even(count(*) OVER () / 2, 0) AS is_early
        FROM stream_events
    ), loads AS (
        SELECT *, 1 AS batch FROM {_status_sql("(FROM halves WHERE is_early)")}
        UNION ALL
        SELECT *, 2 FROM {_status_sql("(FROM halves WHERE NOT is_early)")}
    )
    SELECT customer_id, country_name, subscriber_type, loads.is_subscriber, loads.num_streams, batch,
           loads.is_subscriber = whole.is_subscriber AND loads.num_streams = whole.num_streams AS matches_whole
    FROM loads JOIN {_PROFILES} USING (customer_id) JOIN {_status_sql("stream_events")} whole USING (customer_id)
    QUALIFY batch = min(batch) OVER (PARTITION BY customer_id)
"""

INGEST_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           n_rows, n_rows - n_filled AS n_null, n_null / nullif(n_rows, 0) AS null_fraction, n_distinct,
           n_filled - n_distinct AS n_repeated
    FROM (SELECT *, (SELECT count(*) FROM {table}) AS n_rows FROM (DESCRIBE {table}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE n_filled) USING (column_name)
    JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE n_distinct) USING (column_name)
    """ for table in ("subscribers", "invoices", "stream_events"))

SUBSCRIBER_ISSUES = """
    SELECT * FROM (
        SELECT row_id, customer_id, row_id > min(row_id) OVER (PARTITION BY customer_id) AS is_duplicate,
               concat_ws(',', if(last_name IS NULL, 'last_name', NULL), if(first_name IS NULL, 'first_name', NULL),
                         if(dob IS NULL, 'dob', NULL), if(city IS NULL, 'city', NULL),
                         if(state IS NULL, 'state', NULL), if(country_name IS NULL, 'country_name', NULL),
                         if(gender IS NULL, 'gender', NULL)) AS missing_columns,
               EXISTS (FROM invoices i WHERE i.customer_id = s.customer_id AND invoice_item IS NOT NULL)
                   AS has_plan,
               EXISTS (FROM stream_events e WHERE e.customer_id = s.customer_id AND stream_id IS NOT NULL)
                   AS has_streams
        FROM subscribers s
    )
    WHERE is_duplicate OR missing_columns <> '' OR NOT has_plan OR NOT has_streams
"""

CHURN_MARKET_REPORT = f"""
    SELECT country_name, subscriber_type, sum(is_subscriber)::bigint AS n_active,
           count(*) - n_active AS n_churned, 100 * n_churned / count(*) AS churn_percent,
           100 * sum(n_churned) OVER market / sum(count(*)) OVER market AS market_churn_percent,
           count(*) / sum(count(*)) OVER market AS plan_share, avg(num_streams) AS mean_streams
    FROM {_CUSTOMERS}
    WHERE country_name IS NOT NULL
    GROUP BY country_name, subscriber_type
    WINDOW market AS (PARTITION BY country_name)
"""

CHURN_PLAN_CROSSTAB = f"""
    PIVOT (SELECT country_name, is_subscriber, subscriber_type, 1 AS n FROM {_CUSTOMERS} WHERE country_name NOT NULL)
    ON subscriber_type USING sum(n)::bigint
"""

CHURN_BY_AGE_BAND = f"""
    WITH known AS (
        SELECT *, min(age) OVER () AS low, max(age) OVER () AS high
        FROM {_CUSTOMERS} WHERE country_name IS NOT NULL AND age IS NOT NULL
    )
    SELECT country_name, greatest(1, ceil(8 * (age - low) / nullif(high - low, 0)))::int AS age_band,
           min(age) AS youngest, max(age) AS oldest, count(*) AS n_customers,
           avg(1 - is_subscriber) AS churn_rate, avg(num_streams) AS mean_streams
    FROM known GROUP BY ALL
"""

CHURN_GROUP_SUMMARY = f"""
    SELECT country_name, is_subscriber, measure, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd,
           min(v)::double AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v)::double AS maximum
    FROM (UNPIVOT (FROM {_CUSTOMERS}) ON age, num_streams INTO NAME measure VALUE v)
    WHERE country_name IS NOT NULL
    GROUP BY ALL
"""

DAILY_STREAM_ACTIVITY = """
    SELECT stream_date, (isodow(stream_date) - 1)::int AS weekday, (weekday > 3)::int AS is_weekend,
           count(stream_id) AS n_streams, count(DISTINCT customer_id) AS n_customers,
           count(*) FILTER (subscription_stopped = 1) AS n_stopped,
           (sum(count(stream_id)) OVER (ORDER BY stream_date))::bigint AS running_streams
    FROM stream_events WHERE stream_date IS NOT NULL GROUP BY stream_date
"""

STREAM_EVENT_DEDUPE = "SELECT DISTINCT * FROM stream_events"

CHURN_BATCH_SCORING = """
    WITH requests AS (
        SELECT DISTINCT unique_id, logged_at,
               CASE WHEN coalesce(country, subscriber_type, age::text, num_streams::text) IS NOT NULL
               THEN 0.105 - 0.02 * coalesce(age, 38) - 0.05 * coalesce(num_streams, 24)
                    + if(country = 'isle_of_quell', 2.4, 0) + if(subscriber_type IN ('plus', 'max'), 0.4, 0)
               END AS z
        FROM prediction_log
    )
    SELECT unique_id, strftime(logged_at, '%Y-%m') AS log_month, if(z IS NULL, 'rejected', 'scored') AS status,
           1 / (1 + exp(-z)) AS probability, (z > 0)::int AS prediction, '2.0' AS scored_by
    FROM requests
"""

CHURN_STREAM_SCORING = CHURN_BATCH_SCORING
