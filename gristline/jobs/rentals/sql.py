"""DuckDB SQL equivalents of the rental queries that have exact results."""

CURRENT_ROOMS = """(
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY last_modified DESC, row_id) = 1
)"""

LISTING_SNAPSHOT_INGEST = f"""
    WITH filled AS (
        UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id, name))::text FROM listings)
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME field VALUE v
    ), complete AS (
        SELECT row_id FROM filled GROUP BY row_id HAVING count(*) = (SELECT count(DISTINCT field) FROM filled)
    )
    SELECT room_id, room_type, city, neighborhood, overall_satisfaction, price,
           sign(price) * ln(1 + abs(price)) AS log_price, latitude, longitude, last_modified, n_snapshots
    FROM {CURRENT_ROOMS} JOIN complete USING (row_id)
    JOIN (SELECT room_id, count(*) AS n_snapshots FROM listings GROUP BY room_id) USING (room_id)
"""

ROOM_TYPE_F_STATISTICS = f"""
    WITH rooms AS (
        SELECT room_type, reviews, overall_satisfaction, minstay, bedrooms, price,
               16 * bedrooms + 8 * bathrooms + 4 * accommodates + minstay AS size_score
        FROM {CURRENT_ROOMS} WHERE room_type IS NOT NULL
    ), centred AS (
        SELECT *, avg(v) OVER (PARTITION BY feature, room_type) AS own, avg(v) OVER (PARTITION BY feature) AS grand
        FROM (UNPIVOT rooms ON COLUMNS(* EXCLUDE (room_type)) INTO NAME feature VALUE v)
    )
    SELECT feature, count(*) AS n, count(DISTINCT room_type)::int AS n_groups,
           sum((own - grand) ** 2) / nullif(n_groups - 1, 0) / nullif(sum((v - own) ** 2), 0) * (n - n_groups)
               AS f_statistic
    FROM centred GROUP BY feature
"""

PRICE_TREND_LINES = f"""
    WITH points AS (
        SELECT * FROM {CURRENT_ROOMS} UNPIVOT INCLUDE NULLS (
            v FOR feature IN (accommodates, bedrooms, bathrooms, reviews, overall_satisfaction, minstay)
        )
        WHERE room_type IS NOT NULL AND price IS NOT NULL
    )
    SELECT room_type, feature, count(v) AS n, nullif(regr_slope(price, v), 'NaN') AS slope,
           nullif(regr_intercept(price, v), 'NaN') AS intercept, nullif(corr(price, v), 'NaN') AS r, r * r AS r2,
           row_number() OVER (PARTITION BY room_type ORDER BY round(r, 9) DESC NULLS LAST, feature)::int AS rank
    FROM points GROUP BY room_type, feature
"""

PRICE_BANDS = f"""
    WITH rooms AS (
        SELECT *, rank() OVER (ORDER BY price) - 1 AS cheaper, count(*) OVER () AS n,
               min(price) OVER () AS low, max(price) OVER () AS high
        FROM {CURRENT_ROOMS} WHERE price IS NOT NULL AND room_type IS NOT NULL
    ), banded AS (
        SELECT *, 1 + len([i FOR i IN range(1, 5) IF 5 * cheaper > i * (n - 1)]) AS quantile,
               1 + len([i FOR i IN range(1, 3) IF 3 * (price - low) > i * (high - low)]) AS width
        FROM rooms
    )
    SELECT method, band::int AS band, room_type, count(*) AS n_rooms, min(price) AS min_price,
           max(price) AS max_price, avg(overall_satisfaction) AS mean_satisfaction
    FROM (UNPIVOT banded ON quantile, width INTO NAME method VALUE band) GROUP BY ALL
"""

CITY_PRICE_RANKING = """
    WITH cells AS (
        SELECT city, year(last_modified)::int AS year, count(*) AS n_rows, avg(price) AS mean_price
        FROM listings WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY ALL
    ), cities AS (
        SELECT city, if(count(*) = (SELECT count(DISTINCT year) FROM cells), avg(mean_price), NULL) AS city_mean
        FROM cells GROUP BY city
    ), ranked AS (
        SELECT *, row_number() OVER (ORDER BY round(city_mean, 6) DESC NULLS LAST, city)::int AS city_rank
        FROM cities
    )
    SELECT city, year, coalesce(n_rows, 0) AS n_rows, mean_price, city_mean, city_rank
    FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM cells)) AS year FROM ranked)
    LEFT JOIN cells USING (city, year)
"""

CITY_ROOM_TYPE_MIX = f"""
    SELECT city, room_type, count(*) AS n, n / sum(n) OVER (PARTITION BY city) AS share
    FROM {CURRENT_ROOMS} WHERE city IS NOT NULL AND room_type IS NOT NULL GROUP BY city, room_type
"""

ROOM_IMPUTATION_ERRORS = f"""
    WITH known AS (
        SELECT feature, v, ('0x' || md5('hidden:' || room_id)[:8])::bigint < 0.1 * 2 ** 32 AS is_hidden
        FROM {CURRENT_ROOMS} UNPIVOT (
            v FOR feature IN (accommodates, bedrooms, bathrooms, reviews, overall_satisfaction, minstay)
        )
    ), fillings AS (
        SELECT feature, unnest(['mean', 'median']) AS strategy, unnest([avg(v), median(v)]) AS fill_value
        FROM known WHERE NOT is_hidden GROUP BY feature
    )
    SELECT feature, strategy, fill_value, count(*) AS n_hidden, avg(abs(v - fill_value)) AS mae,
           sqrt(avg((v - fill_value) ** 2)) AS rmse
    FROM known JOIN fillings USING (feature) WHERE is_hidden GROUP BY ALL
"""
