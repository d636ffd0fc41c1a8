"""Preprocess the car dataset into model inputs: split, impute, encode and scale."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.cleaning import concat_rows, select_features
from fitloom.operators.features import (
    OneHotEncoderModel,
    MedianImputerModel,
    MedianImputer,
    StandardScalerModel,
    StandardScaler,
    one_hot_encode_long,
)
from fitloom.operators.metrics import split_sizes
from fitloom.operators.splits import TRAIN, VAL, filter_splits, train_val_test_split
from fitloom.operators.stages import save_model
from fitloom.plans.cars import NUMERIC_FEATURES, TARGET, load_features, load_targets
from fitloom.runtime import materialize, resolve_output_dir, run_concurrently

# American cars are the reference category; European and Asian cars each get an indicator column.
ENCODED_ORIGINS = (2, 3)
INPUT_COLUMNS = (*NUMERIC_FEATURES, *(f"origin_{code}" for code in ENCODED_ORIGINS))


def origin_indicators() -> OneHotEncoderModel:
    return OneHotEncoderModel("origin", list(ENCODED_ORIGINS))


def split_labelled(cars_df: DataFrame) -> DataFrame:
    """Split rows with a non-null target: 20% for test, then 20% of the remainder for validation."""
    return train_val_test_split(
        cars_df.filter(F.col(TARGET).isNotNull()), test=0.2, val=0.2, seed=1
    )


def load_split_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled cars with their split and raw features, materialised because fitting makes multiple passes."""
    labelled_df = split_labelled(load_targets(spark, data_dir))
    return materialize(
        labelled_df.join(load_features(spark, data_dir), "row_id", "left")
    )


@dataclass(frozen=True)
class CarDesignMatrix:
    """Design matrices for the split car dataset. Statistics are fitted lazily and never on the test split."""

    cars: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> CarDesignMatrix:
        return cls(load_split_cars(spark, data_dir))

    @cached_property
    def fill(self) -> MedianImputerModel:
        return MedianImputer(NUMERIC_FEATURES).fit(filter_splits(self.cars, TRAIN, VAL))

    @cached_property
    def unscaled(self) -> DataFrame:
        """All rows with imputed and encoded features, before scaling."""
        encoded_df = origin_indicators().transform(self.fill.transform(self.cars))
        return select_features(
            encoded_df, INPUT_COLUMNS, TARGET, keys=["row_id", "split"]
        )

    @cached_property
    def tuning_scaling(self) -> StandardScalerModel:
        return StandardScaler(INPUT_COLUMNS).fit(filter_splits(self.unscaled, TRAIN))

    @cached_property
    def final_scaling(self) -> StandardScalerModel:
        return StandardScaler(INPUT_COLUMNS).fit(
            filter_splits(self.unscaled, TRAIN, VAL)
        )

    @cached_property
    def tuning(self) -> DataFrame:
        """Training and validation rows, scaled with statistics from the training split only."""
        return self.tuning_scaling.transform(filter_splits(self.unscaled, TRAIN, VAL))

    @cached_property
    def final(self) -> DataFrame:
        """All rows, scaled with statistics from the combined training and validation splits."""
        return self.final_scaling.transform(self.unscaled)


def car_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign labelled cars to exact-size training, validation and test splits."""
    return split_labelled(load_targets(spark, data_dir)).select("row_id", "split")


def car_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars in the training, validation and test splits."""
    return split_sizes(car_split(spark, data_dir))


def origin_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``origin`` using the codes found in the data, dropping the lowest."""
    return one_hot_encode_long(load_features(spark, data_dir), "origin")


def car_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with medians fitted on training and validation rows, counting imputed values per row."""
    cars_df = load_split_cars(spark, data_dir)
    imputer = MedianImputer(NUMERIC_FEATURES, count_col="n_filled").fit(
        filter_splits(cars_df, TRAIN, VAL)
    )
    return imputer.transform(cars_df).select(
        "row_id", "split", *NUMERIC_FEATURES, "n_filled"
    )


def car_design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the standardised design matrices using the 'tuning' and 'final' scalers.

    The fitted pipelines are saved as ``tuning_inputs`` and ``final_inputs`` for preprocessing new data.
    """
    design = CarDesignMatrix.load(spark, data_dir)
    matrices = {"tuning": design.tuning, "final": design.final}
    model_dir = resolve_output_dir(spark, out_dir, "car_design_matrix")

    def make_save_task(name: str, scaler: StandardScalerModel):
        pipeline_model = PipelineModel([design.fill, origin_indicators(), scaler])
        return lambda: save_model(spark, pipeline_model, f"{model_dir}/{name}_inputs")

    run_concurrently(
        spark,
        {
            "tuning": make_save_task("tuning", design.tuning_scaling),
            "final": make_save_task("final", design.final_scaling),
        },
    )
    return concat_rows(
        matrix_df.select(F.lit(name).alias("scaling"), "*")
        for name, matrix_df in matrices.items()
    )


JOBS = (
    car_split,
    car_split_sizes,
    origin_one_hot,
    car_median_impute,
    car_design_matrix,
)
