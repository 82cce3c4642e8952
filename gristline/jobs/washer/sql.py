"""DuckDB SQL equivalents of the washer queries that have exact results."""

from gristline.jobs.washer.features import MEASURES

_MIN_MAX_EXPRESSIONS = ", ".join(
    f"{agg}({name}) OVER frame AS {agg}_{name}"
    for name in MEASURES
    for agg in ("min", "max")
)

WASHER_ROLLING_EXTREMES = f"""
    SELECT * FROM (
        SELECT reading_id, machine_id, ts, {_MIN_MAX_EXPRESSIONS} FROM washer_readings
        WINDOW frame AS (PARTITION BY machine_id ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)
    )
    WHERE COLUMNS(*) IS NOT NULL
"""

MEASURE_SUMMARIES = f"""
    WITH readings AS (
        SELECT measure, v, max(v) OVER (PARTITION BY measure) AS top
        FROM (UNPIVOT washer_readings ON {", ".join(MEASURES)} INTO NAME measure VALUE v)
    )
    SELECT measure, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v)::double AS minimum,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
           max(v)::double AS maximum, avg((v > 0.9 * top)::int) AS tail_observed
    FROM readings GROUP BY measure
"""

HARDNESS_HISTOGRAM = """
    WITH bins AS (
        SELECT bin, low + bin * (high - low) * 0.1 AS lower_edge, low + (bin + 1) * (high - low) * 0.1 AS upper_edge
        FROM (
            SELECT unnest(range(10))::int AS bin, low - if(low = high, 0.5, 0) AS low,
                   high + if(low = high, 0.5, 0) AS high
            FROM (SELECT min(hardness) AS low, max(hardness) AS high FROM washer_readings)
        )
    )
    SELECT machine_id, bin, lower_edge::double AS lower_edge, upper_edge::double AS upper_edge,
           count(*) FILTER (hardness >= bins.lower_edge AND (hardness < bins.upper_edge OR bin = 9)) AS n
    FROM (SELECT *, unnest(range(10))::int AS bin FROM washer_readings WHERE hardness IS NOT NULL)
    JOIN bins USING (bin)
    GROUP BY ALL
"""

VOLTAGE_BOX_SUMMARY = """
    WITH boxes AS (
        SELECT machine_id, count(*) AS n, quantile_cont(voltage, 0.25) AS q1,
               quantile_cont(voltage, 0.5) AS median, quantile_cont(voltage, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM washer_readings WHERE voltage IS NOT NULL GROUP BY machine_id
    )
    SELECT machine_id, n, q1, median, q3,
           min(voltage) FILTER (voltage BETWEEN low AND high) AS lower_whisker,
           max(voltage) FILTER (voltage BETWEEN low AND high) AS upper_whisker,
           count(*) FILTER (voltage < low) AS n_low, count(*) FILTER (voltage > high) AS n_high
    FROM washer_readings JOIN boxes USING (machine_id) GROUP BY ALL
"""
