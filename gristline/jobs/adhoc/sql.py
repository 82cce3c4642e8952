"""DuckDB SQL equivalent of the example ad hoc query."""

from gristline.jobs.adhoc.questions import GROUP_BALANCE_SQL

SQL_OVER_TABLES = f"""
    WITH tolerances(table_name, tolerated_ratio) AS (VALUES ('motion_samples', 5), ('washer_readings', 50))
    {GROUP_BALANCE_SQL}
"""
