"""Count concurrent intervals without a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gristline.functions.literals import quoted
from gristline.operators.ordering import with_running_totals


def count_open_intervals_at_ends(
    df: DataFrame, start: str, end: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the intervals (`n_open`) containing each distinct `end` value per group. Both endpoints are inclusive.

    Uses a sweep line: a range-partitioned running total of starts minus ends, so it scales even with a single group.
    """
    events = df.selectExpr(
        *by,
        f"stack(2, {quoted(start)}, 1, 0, {quoted(end)}, 0, 1) AS (instant, opens, closes)",
    )
    delta = events.groupBy(*by, "instant").agg(
        expr("sum(opens - closes) AS change"), expr("sum(closes) AS closes")
    )
    cumulative = with_running_totals(delta, by, ["instant"], {"still_open": "change"})
    return cumulative.filter("closes > 0").selectExpr(
        *by, f"instant AS {quoted(end)}", "still_open + closes AS n_open"
    )
