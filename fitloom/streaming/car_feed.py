"""Update fuel economy predictions incrementally as car records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.car_scoring import apply_linear_models
from fitloom.plans.cars import (
    MESSAGE_ORDER,
    accepted,
    parse_feed,
    get_rejected_messages,
)
from fitloom.runtime import materialize, resolve_output_dir
from fitloom.sources.results import KeyedTable, get_latest_per_key
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.micro_batches import process_available_batches

PREDICTION_SCHEMA = "row_id bigint, model_id bigint, message_id bigint, sent_at timestamp_ntz, predicted double"


def stream_feed_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each car's latest message with every stored model and upsert the results into ``predictions``.

    The table keeps the latest message per key, so duplicates and late data need no streaming state.
    Rejected messages are written to ``quarantine``, deduplicated by ``message_id``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_feed_scoring")
    predictions = KeyedTable(
        spark, f"{output_dir}/predictions", ["row_id", "model_id"], MESSAGE_ORDER
    )
    quarantine = KeyedTable(
        spark, f"{output_dir}/quarantine", ["message_id"], ["sent_at"]
    )
    models = read_table(spark, data_dir, "linear_models")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        feed = materialize(batch_df)
        scored_df = apply_linear_models(
            get_latest_per_key(
                accepted(feed).drop("car_name"), ["row_id"], MESSAGE_ORDER
            ),
            models,
        )
        predictions.upsert(
            scored_df.select("row_id", "model_id", "message_id", "sent_at", "predicted")
        )
        quarantine.upsert(get_rejected_messages(feed))

    process_available_batches(
        parse_feed(stream_table(spark, data_dir, "car_feed", files_per_trigger)),
        process_batch,
        output_dir,
    )
    return predictions.read_or_empty(PREDICTION_SCHEMA)


JOBS = (stream_feed_scoring,)
