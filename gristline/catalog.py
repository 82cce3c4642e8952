"""Registry of the jobs and raw-table queries that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from gristline import jobs
from gristline.jobs.adhoc.questions import query_tables
from gristline.jobs.churn.model import publish_scorecard, train_churn_model
from gristline.jobs.churn.retraining import retrain_monthly
from gristline.jobs.churn.scoring import score_request_stream, score_requests
from gristline.jobs.churn.streams import store_unique_events, update_churn_table
from gristline.jobs.churn.table import ingest_churn_table, load_event_batch
from gristline.jobs.corpus.preparation import clean_corpus
from gristline.jobs.corpus.quality import find_significant_terms
from gristline.jobs.monitoring.drift import watch_input_drift
from gristline.jobs.monitoring.serving import report_serving_load
from gristline.jobs.motion.recognition import predict_activities, train_activity_model
from gristline.jobs.movies.catalog import parse_catalog, publish_top_movies
from gristline.jobs.movies.factors import (
    find_closest_users,
    recommend_movies,
    recommend_users,
    score_pairs,
    train_recommender,
)
from gristline.jobs.pictures.cracks import compare_onnx_backbones, detect_cracks
from gristline.jobs.pictures.datasets import list_surface_pictures
from gristline.jobs.pictures.garments import classify_sparse_lines
from gristline.jobs.pictures.networks import classify_garments, train_garment_network
from gristline.jobs.rentals.reports import compare_room_types
from gristline.jobs.rentals.rooms import merge_room_snapshots
from gristline.jobs.retention.searches import tune_churn_boosting
from gristline.jobs.weather.observations import clean_weather_reports

JOBS: dict[str, Callable] = {
    job.__name__: job
    for job in (
        ingest_churn_table,
        load_event_batch,
        update_churn_table,
        store_unique_events,
        train_churn_model,
        retrain_monthly,
        tune_churn_boosting,
        publish_scorecard,
        score_requests,
        score_request_stream,
        watch_input_drift,
        report_serving_load,
        clean_weather_reports,
        train_activity_model,
        predict_activities,
        parse_catalog,
        publish_top_movies,
        train_recommender,
        recommend_movies,
        recommend_users,
        score_pairs,
        find_closest_users,
        merge_room_snapshots,
        compare_room_types,
        clean_corpus,
        find_significant_terms,
        list_surface_pictures,
        classify_sparse_lines,
        train_garment_network,
        classify_garments,
        compare_onnx_backbones,
        detect_cracks,
        query_tables,
    )
}


def _is_query(function: Callable) -> bool:
    """Match public functions that require only `(spark, tables)` and return a DataFrame, excluding `load_` helpers."""
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "tables"]
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith(("_", "load_"))
    )


def _iter_job_functions() -> Iterator[Callable]:
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        for member in vars(importlib.import_module(module.name)).values():
            if inspect.isfunction(member) and member.__module__ == module.name:
                yield member


QUERIES: dict[str, Callable] = {
    query.__name__: query for query in filter(_is_query, _iter_job_functions())
}
