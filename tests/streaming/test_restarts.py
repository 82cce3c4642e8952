"""Restart each stream between input files, then replay its last micro-batch to simulate a crash before commit."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from gristline.jobs.churn.model import publish_scorecard
from gristline.jobs.churn.scoring import score_request_stream
from gristline.jobs.churn.streams import store_unique_events, update_churn_table
from gristline.jobs.monitoring.drift import watch_input_drift
from tests.support import write_raw_table, collect_tuples, write_files

EVENT_HEADER = "event_no,customer_id,stream_id,stream_date,subscription_stopped\n"
EVENTS = [
    EVENT_HEADER + "5,1,7,2019-05-01,1\n6,2,,2019-05-01,0\n",
    EVENT_HEADER + "5,1,7,2019-05-01,1\n9,1,7,2018-01-01,0\n8,2,7,,1\n",
]
# These requests are synthetic test data.
REQUEST_HEADER = "unique_id,logged_at,country,subscriber_type,age,num_streams\n"
REPEATED_REQUEST = "a,2019-12-31 23:00:00,isle_of_quell,max,30,\n"
REQUESTS = [
    REQUEST_HEADER + REPEATED_REQUEST + "b,2019-07-01 00:00:00,,,,\n",
    REQUEST_HEADER
    + REPEATED_REQUEST
    + "c,2019-12-31 01:00:00,x,x,50,\nd,2019-07-01 09:00:00,,,40,2\n",
]


@pytest.fixture
def feed(tmp_path):
    def run_with_restarts(job, csv_batches):
        source, target, checkpoint = (
            str(tmp_path / name) for name in ("inbox", "target", "checkpoint")
        )
        for index, csv_batch in enumerate(csv_batches):
            write_files(tmp_path / "inbox", {f"{index}.csv": csv_batch})
            job(source, target, checkpoint)
        for commit_file in (tmp_path / "checkpoint" / "commits").glob(
            f"*{len(csv_batches) - 1}*"
        ):
            commit_file.unlink()
        return job(source, target, checkpoint)

    return run_with_restarts


def test_late_events_are_counted_without_overwriting_newer_status(
    spark, tmp_path, feed
):
    write_raw_table(tmp_path, "subscribers", row_id=[1, 2], customer_id=[1, 2])
    write_raw_table(
        tmp_path,
        "invoices",
        invoice_id=[1, 2],
        customer_id=[1, 2],
        invoice_item=["lite", "max"],
    )
    result_df = feed(
        lambda *paths: update_churn_table(
            spark, str(tmp_path), *paths, file_format="csv"
        ),
        EVENTS,
    )
    may_1 = dt.date(2019, 5, 1)
    assert collect_tuples(result_df) == [
        (1, None, "lite", may_1, 0, 3),
        (2, None, "max", may_1, 1, 1),
    ]
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        update_churn_table(
            spark,
            str(tmp_path),
            *(f"{tmp_path}/{name}" for name in ("inbox", "target", "new")),
            "csv",
        )


def test_events_are_deduplicated_with_rocksdb_state_store_in_new_sessions(
    spark, tmp_path, feed
):
    result_df = feed(
        lambda *paths: store_unique_events(
            spark.newSession(), *paths, file_format="csv"
        ),
        EVENTS,
    )
    assert collect_tuples(result_df, "event_no") == [(5,), (6,), (8,), (9,)]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_requests_are_logged_exactly_once_by_month(spark, tmp_path, feed):
    models_path = str(tmp_path / "models")
    publish_scorecard(spark, models_path)
    result_df = feed(
        lambda *paths: score_request_stream(
            spark, models_path, "2.0", *paths, file_format="csv"
        ),
        REQUESTS,
    )
    assert collect_tuples(
        result_df, "unique_id", "log_month", "status", "prediction"
    ) == [
        ("a", "2019-12", "scored", 1),
        ("b", "2019-07", "rejected", None),
        ("c", "2019-12", "scored", 0),
        ("d", "2019-07", "scored", 0),
    ]


def test_late_requests_update_drift_for_their_event_date(spark, tmp_path, feed):
    history_path = write_raw_table(
        tmp_path,
        "prediction_log",
        unique_id=["x", "y"],
        model_version=["0.1", "1.0"],
        age=[40, 99],
    )
    result_df = feed(
        lambda *paths: watch_input_drift(
            spark, history_path, *paths, file_format="csv"
        ),
        REQUESTS,
    )
    july_1 = dt.date(2019, 7, 1)
    december_31 = dt.date(2019, 12, 31)
    assert collect_tuples(result_df) == [
        (july_1, "age", 1, 0),
        (july_1, "num_streams", 1, None),
        (december_31, "age", 2, 10),
    ]
