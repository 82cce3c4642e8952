"""DuckDB SQL versions of the motion queries that have exact results."""

MOTION_FEATURE_ENCODING = r"""
    WITH classes AS (
        SELECT activity, (row_number() OVER (ORDER BY count(*) DESC, activity) - 1)::int AS activity_index,
               count(*) OVER () AS n_classes
        FROM motion_samples GROUP BY activity
    ), normalised AS (
        SELECT sample_id, activity, COLUMNS('^([xyz])$') / greatest(abs(x) + abs(y) + abs(z), 1) AS "\1_norm"
        FROM motion_samples
    )
    SELECT sample_id, activity_index, [(i = activity_index)::int FOR i IN range(n_classes - 1)] AS activity_vector,
           x_norm, y_norm, z_norm,
           coalesce((x_norm - min(x_norm) OVER ()) / nullif(max(x_norm) OVER () - min(x_norm) OVER (), 0), 0.5)
               AS x_scaled,
           coalesce((y_norm - min(y_norm) OVER ()) / nullif(max(y_norm) OVER () - min(y_norm) OVER (), 0), 0.5)
               AS y_scaled,
           coalesce((z_norm - min(z_norm) OVER ()) / nullif(max(z_norm) OVER () - min(z_norm) OVER (), 0), 0.5)
               AS z_scaled
    FROM normalised JOIN classes USING (activity)
"""

MOTION_PAIR_DENSITY = """
    WITH binned AS (
        SELECT sample_id, activity, axis,
               coalesce(10 * (v - min(v) OVER along) // nullif(max(v) OVER along - min(v) OVER along, 0), 5) AS bin
        FROM (UNPIVOT motion_samples ON x, y, z INTO NAME axis VALUE v) WINDOW along AS (PARTITION BY axis)
    )
    SELECT a.activity, a.axis AS axis_a, b.axis AS axis_b, least(a.bin, 9) AS bin_a, least(b.bin, 9) AS bin_b,
           count(*) AS n
    FROM binned a JOIN binned b USING (sample_id) WHERE a.axis < b.axis GROUP BY ALL
"""

CLASS_BALANCE_REPORT = """
    SELECT *, n_samples / sum(n_samples) OVER () AS share,
           round_even(10000 * n_samples / sum(n_samples) OVER (), 0) / 100 AS percent,
           avg(n_samples) OVER () / n_samples AS class_weight,
           min(n_samples) OVER () AS min_size, max(n_samples) OVER () AS max_size,
           avg(n_samples) OVER () AS mean_size, stddev_samp(n_samples) OVER () AS sd_size,
           max_size / min_size AS imbalance_ratio
    FROM (
        SELECT activity, count(*) AS n_samples, count(DISTINCT source) AS n_sources
        FROM motion_samples GROUP BY activity
    )
"""

ACTIVITY_SILHOUETTE = """
    WITH clusters AS (
        SELECT activity AS cluster, count(*) AS n, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz,
               var_pop(x) + var_pop(y) + var_pop(z) AS spread
        FROM motion_samples GROUP BY activity
    ), distances AS (
        SELECT *, (x - cx) ** 2 + (y - cy) ** 2 + (z - cz) ** 2 + spread AS d
        FROM (SELECT *, unnest((SELECT list(cluster) FROM clusters)) AS cluster FROM motion_samples)
        JOIN clusters USING (cluster)
    ), samples AS (
        SELECT sample_id, activity, x, y, z, max(d * n / nullif(n - 1, 0)) FILTER (cluster = activity) AS a,
               min(d) FILTER (cluster <> activity) AS b,
               CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS s
        FROM distances GROUP BY sample_id, activity, x, y, z
    )
    SELECT activity, count(*) AS n_samples, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           avg(s) AS silhouette, (SELECT avg(s) FROM samples) AS overall_silhouette
    FROM samples GROUP BY activity
"""
