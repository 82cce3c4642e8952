"""Short run reports, written to the `gristline` logger."""

import logging

from pyspark.sql import DataFrame

from gristline.plans.lineage import new_work_dir

log = logging.getLogger("gristline")

MAX_LOGGED_ROWS = 200


def report(title: str, df: DataFrame) -> None:
    """Log a summary table, such as holdout scores. Above `MAX_LOGGED_ROWS`, write it to Parquet and log the path."""
    preview_pdf = df.limit(MAX_LOGGED_ROWS + 1).toArrow().to_pandas()
    if len(preview_pdf) <= MAX_LOGGED_ROWS:
        log.info("%s\n%s", title, preview_pdf.to_string(index=False))
    else:
        path = new_work_dir(df.sparkSession, "report")
        df.write.parquet(path)
        log.info("%s: stored as Parquet in %s", title, path)
