"""DuckDB SQL equivalents of the weather queries that have exact results."""


def _parse_number_sql(column: str, flags: str = "") -> str:
    stripped = f"trim(translate({column}, '{flags}', ''), ' ')"
    return rf"try_cast(regexp_extract({stripped}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS double) AS {column}"


WEATHER_CLEAN = f"""
    SELECT * FROM (
        SELECT obs_id, station, observed_at, elevation, {_parse_number_sql("wind_speed")}, {_parse_number_sql("wind_direction")},
               {_parse_number_sql("station_pressure", "s,")}, pressure_tendency, {_parse_number_sql("precip", "s,")},
               {_parse_number_sql("humidity", "*")}, {_parse_number_sql("temp_c", "*")}
        FROM weather_hourly
    )
    WHERE wind_speed <> 0 AND COLUMNS(* EXCLUDE (elevation)) IS NOT NULL
"""

WEATHER_CORRELATIONS = f"""
    WITH readings AS (
        UNPIVOT ({WEATHER_CLEAN}) ON COLUMNS(* EXCLUDE (obs_id, station, observed_at, elevation))
        INTO NAME measure VALUE v
    )
    SELECT a.measure AS column_a, b.measure AS column_b, count(*) AS n, nullif(corr(a.v, b.v), 'NaN') AS r
    FROM readings a JOIN readings b USING (obs_id) GROUP BY ALL
"""
