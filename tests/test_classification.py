"""Test standardization, PCA and the logistic, SVM and k-NN classifiers against NumPy reference implementations."""

from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pytest import approx

from fitloom.operators.classifier_tuning import FAMILIES, NEIGHBOR_COUNTS, PENALTIES
from fitloom.operators.linear_classifiers import (
    LinearClassifier,
    fit_linear_classifiers,
)
from fitloom.operators.neighbors import Limits
from fitloom.operators.pca import RandomizedPCA, ExactPCA
from fitloom.operators.stages import load_model
from fitloom.operators.vectors import VectorStandardizer
from fitloom.plans import photo_classifiers, photo_vectors
from fitloom.plans.photos import split_by_class, load_usable_photos
from tests import brute_force
from tests.helpers import assert_same_rows, columns, rows, make_vector_df

SETTINGS = [(kind, c) for kind in ("logistic", "svm") for c in PENALTIES]


@cache
def photos_of(spark, data_dir):
    table = columns(split_by_class(load_usable_photos(spark, data_dir)))
    split_masks = {split: table["split"] == split for split in ("train", "val", "test")}
    coords, ratios = brute_force.principal_coordinates(
        table["pixels"], split_masks["train"]
    )
    return SimpleNamespace(
        ids=table["row_id"],
        pixels=table["pixels"],
        y=table["label"],
        x=coords,
        ratios=ratios,
        **split_masks,
    )


@pytest.fixture(scope="module")
def photos(spark, large_dir):
    return photos_of(spark, large_dir)


@pytest.fixture(scope="module")
def optima(spark, photos):
    """Fit models on the reference PCA projection. The first test below verifies that they minimize the objective."""
    train_df = make_vector_df(
        spark, photos.x[photos.train], label=photos.y[photos.train]
    )
    return dict(
        zip(SETTINGS, fit_linear_classifiers(train_df, "vector", SETTINGS), strict=True)
    )


@pytest.fixture(scope="module", autouse=True)
def reduce_photos_once():
    """Cache the dimensionality reduction that every classifier job starts with. It is tested separately."""
    cached_loader = cache(photo_vectors.load_reduced_photos)
    with pytest.MonkeyPatch.context() as patch:
        for module in (photo_vectors, photo_classifiers):
            patch.setattr(module, "load_reduced_photos", cached_loader)
        yield


def compute_linear_scores(model, x):
    return x @ model.weights[:, :-1].T + model.weights[:, -1]


@pytest.fixture(scope="module")
def voters(photos):
    """Return the labels of each validation photo's nearest training neighbors, nearest first."""
    neighbor_idx, _ = brute_force.neighbors(
        photos.x[photos.val], photos.x[photos.train], max(NEIGHBOR_COUNTS), places=6
    )
    return photos.y[photos.train][neighbor_idx]


def assert_is_minimum(model, x, y, c):
    objective, gradient = brute_force.classifier_objective(
        model.kind, model.weights, x, y, c
    )
    assert model.objective == approx(objective, rel=1e-9)
    # The penalty makes the objective 1-strongly convex, so half the squared gradient norm bounds the optimality gap.
    assert (gradient**2).sum() / 2 < 1e-5 * objective


@pytest.mark.parametrize(("kind", "c"), SETTINGS)
def test_linear_classifiers_converge(photos, optima, kind, c):
    assert_is_minimum(
        optima[kind, c], photos.x[photos.train], photos.y[photos.train], c
    )


def test_linear_classifiers_converge_on_separable_classes(spark, photos):
    x, y = photos.x[:40, :14], photos.y[:40] % 5
    models = fit_linear_classifiers(
        make_vector_df(spark, x, label=y).checkpoint(), "vector", SETTINGS
    )
    for model, (_, c) in zip(models, SETTINGS, strict=True):
        assert_is_minimum(model, x, y, c)


def test_standardized_pixels_match_reference(spark, odd_dir, tmp_path):
    photos = photos_of(spark, odd_dir)
    result = columns(photo_vectors.pixel_standardize(spark, odd_dir, str(tmp_path)))
    assert_allclose(
        result["features"],
        brute_force.standardize(photos.pixels, photos.train),
        atol=1e-10,
    )
    assert_allclose(
        load_model(spark, f"{tmp_path}/scaling").mean,
        photos.pixels[photos.train].mean(axis=0),
    )


@pytest.mark.parametrize(
    "folder", ["odd_dir", "large_dir"], ids=["fewer than 100 axes", "100 axes"]
)
def test_pca_projection_matches_reference_and_reloaded_model(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    projected_df = photo_vectors.pca_projection(spark, data_dir, str(tmp_path))
    assert_allclose(
        columns(projected_df)["coords"], photos_of(spark, data_dir).x, atol=1e-7
    )
    reprojected_df = load_model(spark, f"{tmp_path}/axes").transform(
        photo_vectors.load_split_photos(spark, data_dir)
    )
    assert_same_rows(reprojected_df.select(projected_df.columns), projected_df)


def test_explained_variance(spark, large_dir, photos):
    report = columns(photo_vectors.pca_explained_variance(spark, large_dir))
    assert_allclose(
        [report["ratio"], report["cumulative"]],
        [photos.ratios, photos.ratios.cumsum()],
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "folder", ["odd_dir", "large_dir"], ids=["fewer than 100 axes", "100 axes"]
)
def test_approximate_pca_explains_nearly_as_much_variance_as_exact(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    photos = photos_of(spark, data_dir)
    report = columns(photo_vectors.approx_pca(spark, data_dir))
    features = brute_force.standardize(photos.pixels, photos.train)[photos.train]
    assert_allclose(
        report["axis"] @ report["axis"].T, np.eye(len(photos.ratios)), atol=1e-8
    )
    assert_allclose(
        report["ratio"],
        (features @ report["axis"].T).var(axis=0) / features.var(axis=0).sum(),
        rtol=1e-7,
    )
    assert (report["cumulative"] >= 0.99 * photos.ratios.cumsum()).all()
    assert (report["cumulative"] <= photos.ratios.cumsum() + 1e-9).all()


@pytest.mark.parametrize(
    "axes", [ExactPCA("vector"), RandomizedPCA("vector")], ids=["exact", "approximate"]
)
def test_pca_ignores_constant_features(spark, axes):
    vectors = np.column_stack(
        [np.random.default_rng(0).normal(1e6, 1, (40, 3)), np.full(40, 0.1)]
    )
    model = axes.fit(make_vector_df(spark, vectors))
    expected, _ = brute_force.principal_coordinates(vectors[:, :3], np.full(40, True))
    assert_allclose(
        columns(model.transform(make_vector_df(spark, vectors + [0, 0, 0, 255])))[
            "coords"
        ],
        expected,
        atol=1e-7,
    )
    constant_df = make_vector_df(spark, np.ones((5, 4)))
    assert rows(
        axes.fit(constant_df).transform(constant_df).select("row_id", "coords")
    ) == [(i, []) for i in range(5)]
    with pytest.raises(ValueError, match="without training rows"):
        axes.fit(constant_df.limit(0))


def test_zero_variance_feature_scales_to_zero_or_large_value(spark):
    scaler = VectorStandardizer("vector").fit(
        make_vector_df(spark, np.array([[0.1, 11], [0.1, 13]]))
    )
    scaled = columns(
        scaler.transform(make_vector_df(spark, np.array([[0.1, 11], [1.1, 12]])))
    )["features"]
    assert_allclose(scaled, [[0, -1], [1e8, 0]], rtol=1e-7)


def test_logistic_and_svm_jobs_match_reference(spark, large_dir, photos, optima):
    logistic = columns(photo_classifiers.logistic_fit(spark, large_dir))
    expected = brute_force.softmax(
        compute_linear_scores(optima["logistic", 0.01], photos.x[photos.val])
    )
    assert_allclose(logistic["probabilities"], expected, atol=1e-4)
    assert_array_equal(logistic["prediction"], expected.argmax(axis=1))
    svm = columns(photo_classifiers.linear_svm_fit(spark, large_dir))
    assert_allclose(
        svm["scores"],
        compute_linear_scores(optima["svm", 0.01], photos.x[photos.val]),
        atol=1e-4,
    )
    assert_array_equal(svm["prediction"], svm["scores"].argmax(axis=1))


def test_classes_absent_from_training_are_never_predicted(spark):
    df = make_vector_df(
        spark,
        np.array([[-2.0], [-1.0], [1.0], [2.0]]),
        label=np.array([1, 1, 3, 3], np.int32),
    )
    logistic_df, svm_df = (
        LinearClassifier(kind, "vector", classes=4).fit(df).transform(df)
        for kind in ("logistic", "svm")
    )
    assert all(
        row.prediction == row.label and row.probabilities[::2] == [0, 0]
        for row in logistic_df.collect()
    )
    assert all(
        row.prediction == row.label and row.scores[::2] == [None, None]
        for row in svm_df.collect()
    )
    single_class_model = LinearClassifier("logistic", "vector", classes=4).fit(
        df.filter("label = 3")
    )
    assert single_class_model.transform(df).first().probabilities == [0, 0, 0, 1]
    with pytest.raises(ValueError, match="labels from 0 to 2"):
        LinearClassifier("svm", "vector", classes=3).fit(df)


def test_regularization_sweep(spark, large_dir, photos, optima):
    correct = {
        key: (compute_linear_scores(model, photos.x).argmax(axis=1) == photos.y)[
            photos.val
        ].sum()
        for key, model in optima.items()
    }
    best = {
        max((key for key in SETTINGS if key[0] == kind), key=correct.get)
        for kind in ("logistic", "svm")
    }
    total = photos.val.sum()
    assert rows(
        photo_classifiers.regularization_sweep(spark, large_dir), "model", "c"
    ) == [
        (
            *key,
            approx(optima[key].objective),
            correct[key],
            total,
            correct[key] / total,
            key in best,
        )
        for key in SETTINGS
    ]


def test_knn_jobs_match_reference(spark, large_dir, photos, voters):
    result = columns(photo_classifiers.knn_classify(spark, large_dir))
    votes = brute_force.votes(voters[:, :5])
    assert_array_equal(
        [result["prediction"], result["votes"]],
        [votes.argmax(axis=1), votes.max(axis=1)],
    )
    sweep = columns(photo_classifiers.knn_classifier_sweep(spark, large_dir))
    correct = [
        (brute_force.votes(voters[:, :k]).argmax(axis=1) == photos.y[photos.val]).sum()
        for k in NEIGHBOR_COUNTS
    ]
    assert (sweep["correct"].tolist(), np.flatnonzero(sweep["best"]).tolist()) == (
        correct,
        [np.argmax(correct)],
    )


@pytest.mark.parametrize(
    "job", [photo_classifiers.knn_classify, photo_vectors.embedding_nearest_neighbors]
)
def test_neighbor_jobs_return_same_rows_without_broadcast(spark, large_dir, job):
    assert_same_rows(
        job(spark, large_dir, limits=Limits(block_values=30_000)), job(spark, large_dir)
    )


def test_approximate_knn_mostly_agrees_with_exact_knn(spark, large_dir, voters):
    result = columns(photo_classifiers.knn_classify(spark, large_dir, recall=0.96))
    assert (
        result["prediction"] == brute_force.votes(voters[:, :5]).argmax(axis=1)
    ).mean() > 0.9


def test_approximate_photo_neighbors_meet_recall_target(spark, large_dir, photos):
    result = columns(
        photo_vectors.approx_photo_neighbors(spark, large_dir), "query_id", "rank"
    )
    _, exact_distances = brute_force.neighbors(
        photos.x[~photos.train], photos.x[photos.train], 20
    )
    assert_array_equal(result["query_id"], photos.ids[~photos.train].repeat(20))
    assert (
        result["distance"].reshape(-1, 20) <= exact_distances[:, -1:] + 1e-6
    ).mean() >= 0.9


def test_confusion_matrices_match_tuned_models(
    spark, large_dir, photos, optima, voters
):
    confusion = columns(
        photo_classifiers.classifier_confusion(spark, large_dir),
        "model",
        "actual",
        "predicted",
    )
    accuracies = {}
    for family in FAMILIES:
        mask = confusion["model"] == family
        (hyperparam,), (accuracies[family],) = set(confusion["setting"][mask]), set(
            confusion["val_accuracy"][mask]
        )
        if family == "knn":
            scores = brute_force.votes(voters[:, : int(hyperparam)])
        else:
            scores = compute_linear_scores(
                optima[family, hyperparam], photos.x[photos.val]
            )
        cell_indices = 10 * photos.y[photos.val] + scores.argmax(axis=1)
        assert_array_equal(
            confusion["n"][mask], np.bincount(cell_indices, minlength=100)
        )
        assert (
            accuracies[family] == (scores.argmax(axis=1) == photos.y[photos.val]).mean()
        )
    assert_array_equal(
        confusion["selected"], confusion["model"] == max(FAMILIES, key=accuracies.get)
    )
    assert confusion["actual_name"][60] == confusion["predicted_name"][6] == "étoile"


def test_refit_uses_training_and_validation_splits(spark, large_dir, photos):
    coords, ratios = brute_force.principal_coordinates(photos.pixels, ~photos.test)
    train_val_df = make_vector_df(
        spark, coords[~photos.test], label=photos.y[~photos.test]
    )
    model = LinearClassifier("logistic", "vector", 0.01).fit(train_val_df)
    is_correct = (compute_linear_scores(model, coords).argmax(axis=1) == photos.y)[
        photos.test
    ]
    assert rows(photo_classifiers.classifier_refit_test(spark, large_dir)) == [
        (
            (~photos.test).sum(),
            100,
            approx(ratios.sum()),
            len(is_correct),
            is_correct.sum(),
            is_correct.mean(),
        )
    ]
