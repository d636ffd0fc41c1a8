"""DuckDB SQL for the expected results of the training log streams after all input is processed."""

from fitloom.plans.search_logs_sql import EPOCH_ACCURACY

BEST_AND_LAST_ACCURACY = f"""
SELECT run_id, count(*) AS n_epochs, first(epoch ORDER BY accuracy DESC, epoch) AS best_epoch,
       max(accuracy) AS best_accuracy, last(accuracy ORDER BY epoch) AS last_accuracy
FROM ({EPOCH_ACCURACY}) GROUP BY run_id
"""

HOURLY_LOSSES = """
SELECT run_id, date_trunc('hour', logged_at) AS window_start, count(*) AS n_batches,
       sum(batch_rows)::BIGINT AS n_images, count(*) FILTER (NOT isfinite(loss)) AS n_diverged,
       avg(loss::DOUBLE) FILTER (isfinite(loss)) AS mean_loss
FROM (SELECT DISTINCT * FROM step_losses) GROUP BY ALL
"""
