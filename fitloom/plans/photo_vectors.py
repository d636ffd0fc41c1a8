"""Standardisation, PCA and nearest-neighbour search on photo vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_vector
from fitloom.operators.images import DEFAULT_IMAGE_FORMAT
from fitloom.operators.neighbors import (
    Limits,
    neighbor_rows,
    with_approximate_neighbors,
    with_neighbors,
)
from fitloom.operators.pca import VARIANCE_SCHEMA, RandomizedPCA, ExactPCA, PCAModel
from fitloom.operators.splits import TEST, TRAIN, VAL, filter_splits
from fitloom.operators.stages import save_model
from fitloom.operators.vectors import VectorStandardizer
from fitloom.plans.photos import SEED, split_by_class, stage_photos
from fitloom.runtime import (
    materialize,
    resolve_output_dir,
    increase_parquet_dictionary_size,
)
from fitloom.sizing import create_local_df
from fitloom.sources.tables import read_table

NUM_COMPONENTS = 100
NUM_NEIGHBORS = 20
EMBEDDING_DIM = 64
PIXEL_LEVELS = 256


def load_split_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_class(stage_photos(spark, data_dir))


def fit_pca(images: DataFrame, *splits: str) -> PCAModel:
    return ExactPCA("pixels", NUM_COMPONENTS).fit(filter_splits(images, *splits))


def project(images: DataFrame, pca_model: PCAModel) -> DataFrame:
    return pca_model.transform(images).select("row_id", "split", "label", "coords")


def load_reduced_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the photos with PCA fitted on the training set, and checkpoint the result for repeated model passes."""
    photos = load_split_photos(spark, data_dir)
    return materialize(project(photos, fit_pca(photos, TRAIN)))


def pixel_standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise each pixel position using training set statistics, and save the scaler as ``scaling``.

    Each position has at most 256 distinct values, so the session's Parquet dictionary size is raised to fit them all.
    """
    increase_parquet_dictionary_size(spark, DEFAULT_IMAGE_FORMAT.size * PIXEL_LEVELS)
    photos = load_split_photos(spark, data_dir)
    scaler = VectorStandardizer("pixels").fit(filter_splits(photos, TRAIN))
    save_model(
        spark,
        scaler,
        f"{resolve_output_dir(spark, out_dir, 'pixel_standardize')}/scaling",
    )
    return scaler.transform(photos).select("row_id", "split", "features")


def pca_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project each photo onto 100 principal components, and save the PCA model and its scaling as ``axes``."""
    photos = load_split_photos(spark, data_dir)
    pca_model = fit_pca(photos, TRAIN)
    save_model(
        spark, pca_model, f"{resolve_output_dir(spark, out_dir, 'pca_projection')}/axes"
    )
    return project(photos, pca_model)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-component and cumulative explained variance ratios on the training set."""
    photos = load_split_photos(spark, data_dir)
    if filter_splits(photos, TRAIN).isEmpty():
        return create_local_df(spark, [], VARIANCE_SCHEMA)
    return fit_pca(photos, TRAIN).explained_variance(spark)


def approx_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 100 principal components with randomised PCA, without computing a covariance matrix."""
    train = filter_splits(load_split_photos(spark, data_dir), TRAIN)
    return (
        RandomizedPCA("pixels", NUM_COMPONENTS, seed=SEED)
        .fit(train)
        .explained_variance(spark, with_axes=True)
    )


def approx_photo_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each held-out photo's 20 approximate nearest training neighbours, probing only candidate cells."""
    photos = load_reduced_photos(spark, data_dir)
    neighbors = with_approximate_neighbors(
        filter_splits(photos, VAL, TEST),
        filter_splits(photos, TRAIN),
        "coords",
        NUM_NEIGHBORS,
    )
    return neighbor_rows(neighbors)


def embedding_nearest_neighbors(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find the 20 exact nearest neighbours of each valid embedding, including self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"), EMBEDDING_DIM)
    )
    neighbors = with_neighbors(
        vectors, vectors, "embedding", NUM_NEIGHBORS, id_col="vec_id", limits=limits
    )
    return neighbor_rows(neighbors, "vec_id")


JOBS = (
    pixel_standardize,
    pca_projection,
    pca_explained_variance,
    approx_pca,
    approx_photo_neighbors,
    embedding_nearest_neighbors,
)
