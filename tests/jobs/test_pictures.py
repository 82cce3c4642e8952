import itertools

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from gristline.jobs.pictures import cracks, datasets, garments, networks
from gristline.sources.models import ModelStore
from gristline.sources.tables import table_path


@pytest.fixture(scope="module")
def files(tables):
    readable = "coalesce(len(pixels) = height * width * channels, false) AS is_readable"
    return (
        tables.sql(f"SELECT *, {readable} FROM image_files")
        .set_index("path")
        .sort_index()
    )


@pytest.fixture(scope="module")
def clothes(files):
    valid_images = files[files.index.str.fullmatch(r"garments/[^/]+/[^/]*\.png")].query(
        "is_readable and height == width == 28"
    )
    return valid_images.assign(label=valid_images.index.str.split("/").str[1])


def interleave_paths(files):
    positive, negative = (
        files.index[files.index.str.fullmatch(rf"surfaces/{c}/.*\.jpg")]
        for c in ("positive", "negative")
    )
    return [
        path
        for pair in itertools.zip_longest(positive, negative)
        for path in pair
        if path
    ]


def test_manifest_interleaves_classes(tables, files):
    manifest = tables.run(datasets.image_manifest_split).sort_values("position")
    expected = interleave_paths(files)
    assert list(manifest.path) == expected and list(manifest.position) == list(
        range(len(expected))
    )
    assert (manifest.split == "train").equals(
        manifest.position < len(expected) * 3 // 4
    )
    assert list(manifest.is_readable) == list(files.is_readable[expected])


def test_tensors_match_pixel_by_pixel_resizing(tables, files):
    tensors = tables.run(datasets.image_tensor_prepare).set_index("path").tensor
    assert sorted(tensors.index) == list(
        files.query("is_readable and channels in (1, 3)").index
    )
    for image in files.loc[tensors.index].itertuples():
        expected = []
        for channel, row, column in itertools.product(
            range(int(image.channels)), range(16), range(16)
        ):
            pixel_index = (2 * row + 1) * image.height // 32 * image.width + (
                2 * column + 1
            ) * image.width // 32
            value = image.pixels[int(pixel_index * image.channels) + channel] / 255
            if image.channels == 3:
                value = (value - (0.485, 0.456, 0.406)[channel]) / (
                    0.229,
                    0.224,
                    0.225,
                )[channel]
            expected.append(value)
        np.testing.assert_allclose(tensors[image.Index], expected)


def test_batches_are_shuffled(tables, clothes):
    batched = (
        tables.run(datasets.image_training_batches).set_index("path").loc[clothes.index]
    )
    classes = sorted(set(clothes.label))
    assert sorted(batched.position) == list(
        range(len(clothes))
    ) and batched.batch.equals(batched.position // 100)
    np.testing.assert_array_equal(
        np.stack(batched.one_hot),
        np.eye(len(classes))[clothes.label.map(classes.index)],
    )
    assert batched.groupby("batch").class_index.nunique().iloc[:-1].ge(5).all()


def test_explained_variance_curve_matches_numpy(tables, clothes):
    eigenvalues = np.linalg.eigvalsh(np.cov(np.stack(clothes.pixels).T))[::-1]
    curve = tables.run(garments.garment_variance_curve).sort_values("n_components")
    assert set(curve.n_images) == {len(clothes)}
    np.testing.assert_allclose(
        curve.cumulative_share, eigenvalues.cumsum() / eigenvalues.sum(), atol=1e-9
    )


def test_pca_bin_counts_match_numpy_histogram(tables, clothes):
    pixels = np.stack(clothes.pixels)
    components = np.linalg.eigh(np.cov(pixels.T))[1][:, [-1, -2]]
    projected = pixels @ (
        components * np.sign(components[abs(components).argmax(axis=0), [0, 1]])
    )
    edges = [np.histogram_bin_edges(scores, 20) for scores in projected.T]
    bin_counts = tables.run(garments.garment_component_map)
    assert bin_counts.n.sum() == len(clothes)
    for label, group in bin_counts.groupby("label"):
        expected = np.histogramdd(projected[clothes.label == label], edges)[0]
        np.testing.assert_array_equal(group.n, expected[group.pc1_bin, group.pc2_bin])


def test_pca_classifiers_predict_valid_labels(tables, clothes):
    predictions = (
        tables.run(garments.garment_component_classifiers)
        .set_index("path")
        .sort_index()
    )
    assert predictions.label.equals(clothes.label)
    assert (
        predictions.filter(like="_prediction").isin(set(clothes.label)).all(axis=None)
    )


def test_sparse_vectors_preserve_nonzero_pixel_counts(tables, clothes):
    counts = tables.run(garments.sparse_vector_forest).set_index("label").sort_index()
    nonzero_counts = clothes.pixels.map(np.count_nonzero).groupby(clothes.label)
    assert list(counts.n_rows) == list(nonzero_counts.size()) and list(
        counts.n_entries
    ) == list(nonzero_counts.sum())


def test_training_history_flags_best_epoch(tables, clothes):
    history = (
        tables.run(networks.garment_network_history).set_index("epoch").sort_index()
    )
    best_epoch = history.validation_loss.idxmin()
    assert list(history.index) == list(range(1, 11)) and list(
        history.index[history.is_best]
    ) == [best_epoch]
    assert history.train_loss[10] < history.train_loss[1]


def test_batch_inference_matches_numpy_forward_pass(tables, clothes):
    pixels = np.stack(clothes.pixels) / 255
    hidden = np.maximum(
        0,
        pixels
        @ np.fromfunction(lambda i, j: np.sin((i + 1) * (i + j + 2)) / 10, (784, 128)),
    )
    exp_logits = np.exp(
        hidden
        @ np.fromfunction(lambda j, k: np.cos((j + 1) * (j + 1 + k)) / 10, (128, 10))
    )
    expected = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    predictions = (
        tables.run(networks.image_batch_inference).set_index("path").sort_index()
    )
    np.testing.assert_allclose(np.stack(predictions.probabilities), expected)
    np.testing.assert_allclose(predictions.confidence, expected.max(axis=1))
    np.testing.assert_array_equal(predictions.predicted_class, expected.argmax(axis=1))


def test_crack_classifier_holds_out_last_quarter(tables, files):
    paths = interleave_paths(files.query("is_readable and channels == 3"))
    predictions = tables.run(cracks.crack_softmax_classifier).set_index("path")
    test_df = predictions[predictions.is_test]
    assert sorted(predictions.index) == sorted(paths) and sorted(
        test_df.index
    ) == sorted(paths[len(paths) * 3 // 4 :])
    assert (predictions.prediction == (predictions.probability > 0.5)).all()


def naive_conv_features(image, layers):
    size, (height, width) = layers[0].input_size, (int(image.height), int(image.width))
    rows, columns = (
        (2 * np.arange(size) + 1) * length // (2 * size) for length in (height, width)
    )
    resized = np.reshape(image.pixels, (height, width, 3))[rows][:, columns]
    inputs = [(resized / 255 - (0.485, 0.456, 0.406)) / (0.229, 0.224, 0.225)]
    for layer in layers:
        padded, size = (
            np.pad(inputs[-1], [(1, 1), (1, 1), (0, 0)]),
            len(inputs[-1]) // layer.stride,
        )
        y = np.zeros((size, size, layer.out_channels))
        for r, c in np.ndindex(size, size):
            patch = padded[layer.stride * r :, layer.stride * c :][:3, :3].transpose(
                2, 0, 1
            )
            y[r, c] = (
                layer.bias
                + layer.weights.reshape(layer.out_channels, -1) @ patch.ravel()
            )
        y = np.maximum(y + inputs[-2] if layer.has_shortcut else y, 0)
        inputs.append(
            y.reshape(size // 2, 2, size // 2, 2, -1).max(axis=(1, 3))
            if layer.has_pooling
            else y
        )
    return inputs[-1].mean(axis=(0, 1))


def test_published_crack_models_score_images_from_saved_artifacts(
    spark, tables, files, tmp_path
):
    metrics = (
        cracks.pretrained_head_comparison(spark, tables.folder, str(tmp_path))
        .toPandas()
        .set_index("backbone")
    )
    assert metrics.n_test.nunique() == 1 and metrics.test_accuracy.max() > 0.75
    test_paths = interleave_paths(files.query("is_readable and channels == 3"))[
        metrics.n_train.max() :
    ]
    for name, layers in tables.sql("FROM network_layers ORDER BY layer_no").groupby(
        "network"
    ):
        predictions = cracks.detect_cracks(
            spark, table_path(tables.folder, "image_files"), str(tmp_path), name
        ).toPandas()
        predictions = predictions.set_index("path").loc[test_paths]
        assert (
            predictions.prediction == predictions.index.str.contains("positive")
        ).mean() == metrics.test_accuracy[name]
        head = LogisticRegressionModel.load(
            f"{ModelStore(spark, str(tmp_path)).path(name)}/head"
        )
        for path in test_paths[:3]:
            margin = head.coefficients.dot(
                naive_conv_features(files.loc[path], list(layers.itertuples()))
            )
            assert predictions.probability[path] == pytest.approx(
                1 / (1 + np.exp(-margin - head.intercept))
            )
