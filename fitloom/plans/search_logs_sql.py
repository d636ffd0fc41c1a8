"""DuckDB reference queries for the hyperparameter search log reports."""

_LABELLED_PREDICTIONS = """
SELECT DISTINCT run_id, epoch, row_id, guess, label FROM val_guesses JOIN photos USING (row_id)
WHERE label BETWEEN 0 AND 9
"""

EPOCH_ACCURACY = f"""
SELECT run_id, epoch, count(*) FILTER (guess = label) AS correct, count(*) AS total, correct / total AS accuracy
FROM ({_LABELLED_PREDICTIONS}) GROUP BY run_id, epoch
"""

_PERCENTAGE = "(10000 * correct // total + if(2 * (10000 * correct % total) >= total, 1, 0)) / 100"

UNNAMED_CONFUSION_CELLS = f"""
WITH last_epochs AS (
    SELECT run_id, max(epoch) AS epoch FROM ({EPOCH_ACCURACY}) JOIN search_runs USING (run_id)
    WHERE stage = 'final' GROUP BY run_id
), cells AS (SELECT * FROM last_epochs, range(10) labels(label), range(10) guesses(guess))
SELECT run_id, label::INTEGER AS actual, guess::INTEGER AS predicted, epoch, count(row_id) AS n
FROM cells LEFT JOIN ({_LABELLED_PREDICTIONS}) USING (run_id, epoch, label, guess) GROUP BY ALL
"""

EPOCH_LOG = f"""
WITH losses AS (
    SELECT run_id, epoch, count(*) AS n_batches, coalesce(bool_or(NOT isfinite(loss)), false) AS diverged,
           avg(loss::DOUBLE) FILTER (isfinite(loss)) AS mean_loss
    FROM (SELECT DISTINCT * FROM step_losses) GROUP BY run_id, epoch
)
SELECT run_id, epoch, n_batches, diverged, CASE WHEN NOT diverged THEN round(mean_loss, 4) END AS train_loss,
       {_PERCENTAGE} AS val_acc,
       CASE WHEN stage <> 'final' THEN lr
            WHEN epochs >= 1 THEN lr * (1 + cos(pi() * (epoch - 1) / epochs)) / 2 END AS lr
FROM losses JOIN search_runs USING (run_id) LEFT JOIN ({EPOCH_ACCURACY}) USING (run_id, epoch)
"""

LEADERBOARD = f"""
SELECT *,
       row_number() OVER (PARTITION BY study_id, stage ORDER BY best_val_acc DESC, config_no, run_id)::INTEGER AS rank
FROM (
    SELECT run_id, study_id, stage, config_no, arch, opt, lr, wd, dropout, count(epoch) AS n_epochs,
           coalesce(max({_PERCENTAGE}), 0) AS best_val_acc
    FROM search_runs LEFT JOIN ({EPOCH_ACCURACY}) USING (run_id) WHERE stage IN ('coarse', 'fine') GROUP BY ALL
)
"""

FINE_GRIDS = f"""
SELECT study_id, number AS config_no, run_id AS winner_run_id, arch, opt, round(lr * factor, 6) AS lr, wd,
       coalesce(share::DOUBLE, dropout) AS dropout
FROM ({LEADERBOARD}),
     (VALUES (1, 1.5, NULL), (2, 1, NULL), (3, 0.7, NULL), (4, 1, 0.2), (5, 1, 0.4)) changes(number, factor, share)
WHERE stage = 'coarse' AND rank = 1
"""

ABLATION_GAINS = f"""
SELECT study_id, max(100 * correct / total) FILTER (use_bn) AS with_bn,
       max(100 * correct / total) FILTER (NOT use_bn) AS without_bn, with_bn - without_bn AS gain
FROM search_runs LEFT JOIN ({EPOCH_ACCURACY}) USING (run_id) WHERE stage = 'ablation' GROUP BY study_id
"""
