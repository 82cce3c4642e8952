"""End-to-end tests for job entry points, covering source file formats, the CLI and reruns."""

import logging
import shutil
import zipfile

import numpy as np
import pytest

from gristline import cli
from gristline.jobs.churn import model, scoring
from gristline.jobs.churn import table as churn
from gristline.jobs.churn.sql import CHURN_TABLE_INGEST
from gristline.jobs.corpus.preparation import clean_corpus
from gristline.jobs.motion.recognition import predict_activities, train_activity_model
from gristline.jobs.movies import catalog, factors
from gristline.jobs.movies.sql import MOVIE_CATALOG_PARSE, TOP_RATED_MOVIES
from gristline.jobs.pictures import networks
from gristline.jobs.pictures.cracks import compare_onnx_backbones
from gristline.jobs.pictures.datasets import list_surface_pictures
from gristline.jobs.rentals.reports import compare_room_types
from gristline.jobs.rentals.rooms import merge_room_snapshots
from gristline.jobs.rentals.sql import LISTING_SNAPSHOT_INGEST, ROOM_TYPE_F_STATISTICS
from gristline.jobs.weather.sql import WEATHER_CLEAN
from gristline.operators.cleaning import InvalidInputError
from gristline.sources.delimited import write_csv
from gristline.sources.models import ModelNotFoundError, ModelStore
from gristline.sources.stored import StoredTable
from gristline.sources.tables import load_table, table_path
from tests.support import (
    assert_same_rows,
    png,
    write_raw_table,
    collect_tuples,
    write_files,
)


@pytest.fixture
def as_csv(spark, tables, tmp_path):
    def export_table(name):
        write_csv(load_table(spark, tables.folder, name), f"{tmp_path}/{name}.csv")
        return f"{tmp_path}/{name}.csv"

    return export_table


def test_churn_csv_ingest_is_idempotent_and_logs_duplicate_count(
    spark, tables, tmp_path, as_csv, caplog
):
    *_, events_path = map(as_csv, ("subscribers", "invoices", "stream_events"))
    with caplog.at_level(logging.INFO, "gristline"):
        for _ in range(2):
            churn.ingest_churn_table(
                spark, str(tmp_path), events_path, f"{tmp_path}/target"
            )
    stored_df = StoredTable(
        spark, f"{tmp_path}/target", churn.CHURN_SCHEMA, "csv"
    ).read()
    assert_same_rows(stored_df.toArrow(), tables.expected(CHURN_TABLE_INGEST))
    n_duplicates = tables.sql(
        "SELECT count(*) - count(DISTINCT customer_id) FROM subscribers"
    ).iloc[0, 0]
    assert f"repeated customers removed {n_duplicates}" in " ".join(caplog.text.split())


def test_cli_writes_job_result_to_output_directory(spark, tables, tmp_path, as_csv):
    cli.main(
        [
            "clean-weather-reports",
            "--reports",
            as_csv("weather_hourly"),
            "--output",
            f"{tmp_path}/clean",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/clean").toArrow(),
        tables.expected(WEATHER_CLEAN),
    )


def test_cli_parses_lists_flags_and_defaults(tables, capsys):
    parser = cli.build_parser()
    args = parser.parse_args(
        ["find-closest-users", "--models", "m", "--favourites", "3", "5"]
    )
    assert (args.favourites, args.ratings) == ([3, 5], None)
    assert "churn-market-report" in parser.format_help()
    cli.main(
        [
            "query-tables",
            "--query",
            "SELECT count(*) FROM movies",
            "--source",
            tables.folder,
            "--names",
            "movies",
        ]
    )
    assert str(len(tables.sql("FROM movies"))) in capsys.readouterr().out


def test_parses_catalog_and_publishes_top_movies_from_csv(
    spark, tables, tmp_path, as_csv
):
    ratings_path = as_csv("ratings")
    movies_path = as_csv("movies")
    assert_same_rows(
        catalog.parse_catalog(spark, movies_path).toArrow(),
        tables.expected(MOVIE_CATALOG_PARSE),
    )
    for _ in range(2):
        catalog.publish_top_movies(spark, ratings_path, movies_path, f"{tmp_path}/top")
    published_df = StoredTable(
        spark, f"{tmp_path}/top", catalog.TOP_LIST_SCHEMA, "csv"
    ).read()
    assert_same_rows(published_df.toArrow(), tables.expected(TOP_RATED_MOVIES))


def test_merges_zipped_room_snapshots_with_different_schemas(spark, tables, tmp_path):
    listings_df = tables.expected("FROM listings").to_pandas(integer_object_nulls=True)
    for i, (_, snapshot_df) in enumerate(
        listings_df.groupby("survey_id", dropna=False)
    ):
        with zipfile.ZipFile(tmp_path / f"{i % 3}.zip", "a") as archive:
            archive.writestr(
                f"{i}.csv",
                snapshot_df.dropna(axis=1, how="all").iloc[:, ::-1].to_csv(index=False),
            )
            archive.writestr(f"{i}.txt", "Not a table.")
    assert_same_rows(
        merge_room_snapshots(spark, str(tmp_path)).toArrow(),
        tables.expected(LISTING_SNAPSHOT_INGEST),
    )


def test_room_type_comparison_normalizes_csv_headers(spark, tables, tmp_path):
    listings_df = tables.expected("FROM listings").to_pandas(integer_object_nulls=True)
    listings_df.columns = listings_df.columns.str.title().str.replace("_", " \n")
    listings_df.to_csv(tmp_path / "rooms.csv", index=False, na_rep="N/A")
    expected = tables.expected(ROOM_TYPE_F_STATISTICS)
    assert_same_rows(
        compare_room_types(spark, f"{tmp_path}/rooms.csv")
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_scoring_validates_model_and_input_and_appends_to_monthly_partitions(
    spark, tmp_path
):
    # These requests are synthetic test data.
    header = "unique_id,logged_at,country,subscriber_type,age,num_streams"
    csv_text = f"{header}\na,2019-07-31 23:59:59,,,20,1\nb,2019-08-01,,,,\n"
    input_dir = write_files(tmp_path / "in", {"1.csv": csv_text})
    models_dir = f"{tmp_path}/models"
    log_dir = tmp_path / "log"
    with pytest.raises(ModelNotFoundError):
        scoring.score_requests(spark, models_dir, "2.0", input_dir, str(log_dir))
    model.publish_scorecard(spark, models_dir)
    with pytest.raises(InvalidInputError, match="age is missing"):
        scoring.score_requests(
            spark, models_dir, "2.0", write_raw_table(tmp_path, "movies"), str(log_dir)
        )
    for _ in range(2):
        scored_df = scoring.score_requests(
            spark, models_dir, "2.0", input_dir, str(log_dir)
        )
    assert (
        collect_tuples(scored_df, "unique_id", "status")
        == [("a", "scored")] * 2 + [("b", "rejected")] * 2
    )
    assert sorted(path.name for path in log_dir.glob("log_month=*")) == [
        "log_month=2019-07",
        "log_month=2019-08",
    ]
    assert (
        spark.read.parquet(str(log_dir))
        .where("input_shape = '(1, 4)' AND runtime_ms >= 0")
        .count()
        == 4
    )


def test_activity_model_logs_predictions_for_unlabelled_points(spark, tmp_path):
    axes = {axis: [0, 1, 60, 61] * 10 for axis in "xyz"}
    samples_path = write_raw_table(
        tmp_path,
        "motion_samples",
        sample_id=range(40),
        activity=["rest", "rest", "run", "run"] * 10,
        **axes,
    )
    points_path = write_raw_table(
        tmp_path, "motion_points", sample_id=[1, 2], x=[3, 55], y=[0, 63], z=[2, 58]
    )
    with pytest.raises(ModelNotFoundError):
        predict_activities(
            spark, points_path, f"{tmp_path}/models", "7", f"{tmp_path}/log"
        )
    train_activity_model(spark, samples_path, f"{tmp_path}/models", "7")
    predict_activities(spark, points_path, f"{tmp_path}/models", "7", f"{tmp_path}/log")
    log_df = spark.read.parquet(f"{tmp_path}/log")
    assert collect_tuples(log_df, "sample_id", "prediction", "model_version") == [
        (1, "rest", "7"),
        (2, "run", "7"),
    ]
    with pytest.raises(InvalidInputError, match="no usable rows"):
        train_activity_model(
            spark,
            write_raw_table(tmp_path, "motion_samples"),
            f"{tmp_path}/models",
            "8",
        )


def test_saved_recommender_scores_pairs_and_user_subsets(spark, tables, tmp_path):
    models_dir, ratings_path, movies_path = f"{tmp_path}/models", *(
        table_path(tables.folder, name) for name in ("ratings", "movies")
    )
    factors.train_recommender(spark, ratings_path, models_dir)
    ratings_df = tables.sql("FROM ratings")
    scored_df = (
        factors.score_pairs(spark, models_dir, ratings_path)
        .toPandas()
        .drop_duplicates()
        .merge(ratings_df)
    )
    assert (
        len(scored_df) == len(ratings_df)
        and np.sqrt(((scored_df.score - scored_df.rating) ** 2).mean())
        < 0.8 * ratings_df.rating.std()
    )

    user = int(ratings_df.user_id[0])
    movie = int(ratings_df.movie_id[0])
    pairs_path = write_raw_table(
        tmp_path,
        "rating_pairs",
        user_id=[user, user + 2**32, user],
        movie_id=[movie, movie, -1],
    )
    assert collect_tuples(
        factors.score_pairs(spark, models_dir, pairs_path), "user_id", "movie_id"
    ) == [(user, movie)]
    expected = factors.recommend_movies(spark, models_dir, movies_path).where(
        f"user_id = {user}"
    )
    assert_same_rows(
        factors.recommend_movies(spark, models_dir, movies_path, [user]).toArrow(),
        expected.toArrow(),
    )
    assert (
        factors.find_closest_users(
            spark, models_dir, [movie], ratings="never read"
        ).count()
        == 100
    )


def test_clean_corpus_reads_directory_tree_and_reuses_output_on_rerun(spark, tmp_path):
    corpus_dir = write_files(
        tmp_path / "tree", {"pos/1.txt": "Mice, a LOT!", "neg/1.txt": "No mice."}
    )
    lexicon_path = write_raw_table(tmp_path, "lexicon", form=["mice"], lemma=["mouse"])
    expected = [(0, "neg", "mouse", 1), (1, "pos", "mouse lot", 2)]
    assert (
        collect_tuples(
            clean_corpus(spark, corpus_dir, f"{tmp_path}/clean", lexicon_path, ["no"])
        )
        == expected
    )
    shutil.rmtree(corpus_dir)
    assert (
        collect_tuples(clean_corpus(spark, corpus_dir, f"{tmp_path}/clean")) == expected
    )


def test_lists_surface_images_from_directory_tree(spark, tmp_path):
    # Decoders detect the format from content, so PNG bytes work with any extension. One file is deliberately corrupt.
    image = png([[(1, 2, 3)]])
    files = {
        "positive/a.jpg": image,
        "negative/b é.jpg": "broken",
        "negative/c.JPG": image,
        "negative/d.txt": "x",
    }
    write_files(tmp_path / "surfaces", files)
    assert collect_tuples(list_surface_pictures(spark, str(tmp_path))) == [
        ("surfaces/negative/b é.jpg", 0, 1, "validation", False),
        ("surfaces/positive/a.jpg", 1, 0, "train", True),
    ]


def test_garment_network_trains_once_and_classifies_images(spark, tmp_path):
    shapes = {"cap": np.tri(28) * 255, "cape": np.tri(28).T * 255}
    files = {
        f"garments/{label}/{n}.png": png(shape * (1 - n / 99))
        for label, shape in shapes.items()
        for n in range(14)
    }
    images_dir = write_files(tmp_path / "tree", files)
    models_dir = f"{tmp_path}/models"
    log_dir = f"{tmp_path}/runs"
    history, rerun_history = (
        collect_tuples(
            networks.train_garment_network(spark, images_dir, models_dir, "1", log_dir)
        )
        for _ in range(2)
    )
    (run,) = spark.read.parquet(log_dir).collect()
    assert history == rerun_history and run.validation_loss == min(
        epoch[3] for epoch in history
    )
    predictions_df = networks.classify_garments(spark, images_dir, models_dir, "1")
    assert predictions_df.where("predicted_label = split(path, '/')[1]").count() == len(
        files
    )


def encode_protobuf(*fields):
    """Encode (field number, int or bytes) pairs as a protobuf message. Ints and lengths must fit a one-byte varint."""
    return b"".join(
        (
            bytes([field_num << 3, value])
            if isinstance(value, int)
            else bytes([field_num << 3 | 2, len(value)]) + value
        )
        for field_num, value in fields
    )


def onnx_model(op_type):
    """Build a serialized ONNX model that applies a single operator to a float tensor."""
    tensor_type = encode_protobuf((1, encode_protobuf((1, 1))))
    input_info, output_info = (
        encode_protobuf((1, name), (2, tensor_type)) for name in (b"x", b"y")
    )
    graph = encode_protobuf(
        (1, encode_protobuf((1, b"x"), (2, b"y"), (4, op_type))),
        (2, b"g"),
        (11, input_info),
        (12, output_info),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_publishes_classifier_head_for_each_onnx_backbone(spark, tables, tmp_path):
    pytest.importorskip("onnxruntime")
    files = {
        "pooled.onnx": onnx_model(b"GlobalAveragePool"),
        "flat.onnx": onnx_model(b"Flatten"),
    }
    onnx_dir = write_files(tmp_path, files)
    models_dir = f"{tmp_path}/heads"
    images_path = table_path(tables.folder, "image_files")
    comparison_df = compare_onnx_backbones(
        spark, images_path, [f"{onnx_dir}/{name}" for name in files], models_dir, side=4
    )
    assert collect_tuples(comparison_df, "backbone", "n_features") == [
        ("flat", 48),
        ("pooled", 3),
    ]
    assert ModelStore(spark, models_dir).has("pooled") and ModelStore(
        spark, models_dir
    ).has("flat")
