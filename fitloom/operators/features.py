"""Feature transformers for named columns: imputation, one-hot encoding and scaling.

The equivalent MLlib stages give different results: its imputer does not interpolate, its
encoder drops the last category and its scaler uses the sample standard deviation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null
from fitloom.operators.pairing import cross_join_entries
from fitloom.operators.profile import exact_quantiles, summarize
from fitloom.operators.stages import Fitted, Learner
from fitloom.sizing import collect_at_most

MAX_INDICATOR_COLUMNS = 1_000


def _to_finite_double(name: str) -> Column:
    return finite_or_null(F.col(name).cast("double"))


@dataclass(eq=False)
class MedianImputerModel(Fitted):
    """Imputes missing and non-finite values with the fitted medians, optionally counting imputations per row."""

    medians: dict[str, float]
    count_col: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {
            name: F.coalesce(_to_finite_double(name), F.lit(median))
            for name, median in self.medians.items()
        }
        if self.count_col:
            exprs[self.count_col] = sum(
                _to_finite_double(name).isNull().cast("int") for name in self.medians
            )
        return dataset.withColumns(exprs)


@dataclass(eq=False)
class MedianImputer(Learner):
    """Computes each column's exact median, defaulting to 0 for columns with no valid values."""

    columns: Sequence[str]
    count_col: str | None = None

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        medians = exact_quantiles(dataset, summarize(dataset, self.columns), [0.5])
        return MedianImputerModel(
            {name: median or 0.0 for name, (median,) in medians.items()}, self.count_col
        )


@dataclass(eq=False)
class OneHotEncoderModel(Fitted):
    """Replaces a column with one indicator column per listed value. Nulls and unlisted values encode as all zeros."""

    column: str
    values: list

    @property
    def outputs(self) -> list[str]:
        """Output column names: ``<column>_<value>``, or ``<column>_<index>`` if those are not unique identifiers."""
        names = [f"{self.column}_{value}" for value in self.values]
        if len({name.lower() for name in names if name.isidentifier()}) == len(names):
            return names
        return [f"{self.column}_{i}" for i in range(len(names))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators = [
            F.col(self.column).eqNullSafe(value).cast("int") for value in self.values
        ]
        return dataset.withColumns(
            dict(zip(self.outputs, indicators, strict=True))
        ).drop(self.column)


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Learns a column's sorted categories. The first is dropped by default because its indicator is redundant."""

    column: str
    drop_first: bool = True

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        return OneHotEncoderModel(
            self.column,
            collect_categories(dataset, self.column)[int(self.drop_first) :],
        )


def collect_categories(df: DataFrame, column: str) -> list:
    """Collect a column's sorted, distinct non-null values, which must not exceed ``MAX_INDICATOR_COLUMNS`` in number."""
    distinct_df = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return sorted(
        value
        for (value,) in collect_at_most(
            distinct_df, MAX_INDICATOR_COLUMNS, f"values of {column}"
        )
    )


def one_hot_encode_long(
    df: DataFrame, column: str, id_col: str = "row_id"
) -> DataFrame:
    """One-hot encode to one (``feature``, ``indicator``) row per input row and category, dropping the lowest category."""
    categories_df = (
        df.select(F.col(column).alias("_category"))
        .filter("_category IS NOT NULL")
        .distinct()
    )
    non_reference_df = categories_df.filter(
        F.col("_category") > categories_df.agg(F.min("_category")).scalar()
    )
    return cross_join_entries(
        df.select(id_col, column), non_reference_df, id_col
    ).select(
        id_col,
        F.concat(F.lit(f"{column}_"), F.col("_category").cast("string")).alias(
            "feature"
        ),
        F.col(column).eqNullSafe(F.col("_category")).cast("int").alias("indicator"),
    )


@dataclass(eq=False)
class StandardScalerModel(Fitted):
    """Standardises each column as ``(value - mean) / std``."""

    means: dict[str, float]
    deviations: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: (F.col(name) - mean) / self.deviations[name]
                for name, mean in self.means.items()
            }
        )


@dataclass(eq=False)
class StandardScaler(Learner):
    """Computes means and population standard deviations. Constant columns use a scale of 1 and become exactly 0."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> StandardScalerModel:
        means, stds = {}, {}
        for name, stats in summarize(dataset, self.columns).items():
            if not stats.n:
                raise ValueError(
                    f"Cannot learn a scaling: no training row has a value for {name}."
                )
            is_constant = stats.low == stats.high
            means[name] = stats.low if is_constant else stats.mean
            stds[name] = (
                1.0 if is_constant else stats.std * ((stats.n - 1) / stats.n) ** 0.5
            )
        return StandardScalerModel(means, stds)


def assemble_vector(columns: Sequence[str]) -> Column:
    """Gather named columns into one ``array<double>``."""
    return F.array(*columns).cast("array<double>")
