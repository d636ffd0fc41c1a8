"""Compare regression models that predict customer spend from order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_finite
from fitloom.operators.features import MedianImputer, OneHotEncoder, StandardScaler
from fitloom.operators.least_squares import LeastSquares
from fitloom.operators.neighbors import NeighborRegressor
from fitloom.operators.regression_tuning import (
    compare_regressors,
    refit_and_predict,
    stack_predictions,
)
from fitloom.operators.splits import TRAIN, holdout_split, filter_splits
from fitloom.operators.stages import make_pipeline
from fitloom.runtime import materialize, run_concurrently

SPEND_UNIT = 100_000
NUMERIC_FEATURES = (
    "n_orders",
    "n_urgent",
    "n_open",
    "span_days",
    "max_price",
    "balance",
)


def build_spend_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the features and ``spend`` target, one row per customer who has an order with a finite price."""
    price = F.col("o_totalprice")
    order_date = F.col("o_orderdate").cast("date")
    valid_orders = orders.filter(is_finite(price))
    order_stats = valid_orders.groupBy(F.col("o_custkey").alias("row_id")).agg(
        (F.sum(F.round(price, 2)) / SPEND_UNIT).alias("spend"),
        F.count("*").alias("n_orders"),
        F.count_if(F.col("o_orderpriority") == "1-URGENT").alias("n_urgent"),
        F.count_if(F.col("o_orderstatus") == "O").alias("n_open"),
        F.datediff(F.max(order_date), F.min(order_date)).alias("span_days"),
        F.max(price).alias("max_price"),
    )
    accounts = customers.selectExpr(
        "c_custkey AS row_id", "c_acctbal AS balance", "c_mktsegment AS segment"
    )
    return order_stats.join(accounts, "row_id")


def compare_spend_models(
    customers: DataFrame, orders: DataFrame, k: int = 5
) -> DataFrame:
    """Rank linear regression and ``k``-nearest-neighbour regression on a 20% holdout set of customers."""
    dataset = holdout_split(
        materialize(build_spend_features(customers, orders)), fraction=0.2, seed=1
    )
    preprocessor = make_pipeline(
        MedianImputer(NUMERIC_FEATURES), OneHotEncoder("segment")
    ).fit(filter_splits(dataset, TRAIN))
    feature_cols = [*NUMERIC_FEATURES, *preprocessor.stages[-1].outputs]
    preprocessed = preprocessor.transform(dataset)
    scaled = (
        StandardScaler(feature_cols)
        .fit(filter_splits(preprocessed, TRAIN))
        .transform(preprocessed)
    )
    models = {
        "linear": LeastSquares(feature_cols, "spend"),
        "knn": NeighborRegressor(feature_cols, "spend", k),
    }
    refit_steps = {
        name: partial(refit_and_predict, model, scaled)
        for name, model in models.items()
    }
    predictions = stack_predictions(
        run_concurrently(dataset.sparkSession, refit_steps), "spend"
    )
    return compare_regressors(predictions, preference=list(models)).drop("n")
