"""Multinomial logistic regression and one-vs-rest linear SVM classifiers.

Both minimise half the squared L2 norm of the weights plus C times the total loss. They are fitted with
Newton's method: each pass aggregates the loss, gradient and Hessian, and a small linear solve gives the
next step. This converges in about seven passes, where first-order solvers need hundreds. A sweep
warm-starts each C from the optimum of the next smaller one, and all model kinds and classes share each pass.
MLlib supports neither squared hinge loss nor multiclass SVMs.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.matrices import map_matrix, to_matrix
from fitloom.functions.monomials import evaluate_monomials
from fitloom.operators.reduction import aggregate_rows
from fitloom.operators.stages import Fitted, Learner
from fitloom.sizing import collect_at_most

LOGISTIC, SVM = "logistic", "svm"
MAX_ITERATIONS = {LOGISTIC: 2000, SVM: 5000}

# Maximum number of weights per problem, which bounds the dimension of its Hessian.
MAX_WEIGHTS = 8_192
# A fit has converged when the predicted relative decrease in the objective falls below this value.
TOLERANCE = 1e-10
# Step sizes to try while full Newton steps overshoot. A cheap loss-only pass evaluates them all to pick the best.
LINE_SEARCH_STEPS = 0.5 ** np.arange(14)
# With fewer rows than this, a task's partial aggregates would be larger than its input.
MIN_TASK_ROWS = 1_024


@dataclass(eq=False)
class LinearClassifierModel(Fitted):
    """Adds ``prediction`` and per-class ``probabilities`` (logistic) or ``scores`` (SVM).

    ``weights`` has one row per class seen in training, with the intercept last. Unseen classes get
    probability 0 or a null score. ``objective`` is the final value of the training objective.
    """

    kind: str
    vector: str
    classes: int
    seen: list[int]
    weights: np.ndarray
    objective: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kind = self.kind
        num_classes = self.classes
        seen_labels = self.seen
        weights = self.weights

        def score(vectors: np.ndarray) -> np.ndarray:
            scores = weights @ _add_intercept_row(vectors)
            result = np.full(
                (len(vectors), num_classes), 0.0 if kind == LOGISTIC else np.nan
            )
            result[:, seen_labels] = (
                np.exp(_log_softmax(scores)) if kind == LOGISTIC else scores
            ).T
            return result

        output_col = "probabilities"
        values = map_matrix(score, "double", F.col(self.vector), rows=4096)
        if kind == SVM:
            output_col = "scores"
            values = F.transform(values, lambda value: F.nanvl(value, F.lit(None)))
        return dataset.withColumn(output_col, values).withColumn(
            "prediction", argmax(F.col(output_col))
        )


@dataclass(eq=False)
class LinearClassifier(Learner):
    """A 'logistic' or 'svm' classifier for labels 0 to ``classes - 1``. Smaller ``c`` means stronger regularisation."""

    kind: str
    vector: str
    c: float = 1.0
    label: str = "label"
    classes: int = 10

    def _fit(self, dataset: DataFrame) -> LinearClassifierModel:
        return fit_linear_classifiers(
            dataset, self.vector, [(self.kind, self.c)], self.label, self.classes
        )[0]


def fit_linear_classifiers(
    df: DataFrame,
    vector_col: str,
    settings: Sequence[tuple[str, float]],
    label_col: str = "label",
    classes: int = 10,
) -> list[LinearClassifierModel]:
    """Fit one model per (kind, C) in shared passes over ``df``, which should be checkpointed."""
    if any(kind not in MAX_ITERATIONS or not c > 0 for kind, c in settings):
        raise ValueError(
            f"Each setting needs a kind from {', '.join(MAX_ITERATIONS)} and a positive C."
        )
    train_df = df.select(vector_col, label_col)
    label_stats = collect_at_most(
        train_df.groupBy(label_col).agg(F.count("*"), F.max(F.size(vector_col))),
        classes,
        "labels",
    )
    if not label_stats or any(row[0] not in range(classes) for row in label_stats):
        raise ValueError(
            f"Fitting a classifier needs training rows, all with labels from 0 to {classes - 1}."
        )
    seen_labels, counts, widths = map(list, zip(*sorted(label_stats), strict=True))
    train_df = train_df.coalesce(math.ceil(sum(counts) / MIN_TASK_ROWS))
    width = max(widths) + 1

    c_values_by_kind = {
        kind: sorted({c for setting_kind, c in settings if setting_kind == kind})
        for kind, _ in settings
    }
    problems = {
        kind: (
            [_Softmax(c_values, seen_labels, width)]
            if kind == LOGISTIC
            else [_SquaredHinge(c_values, [label], width) for label in seen_labels]
        )
        for kind, c_values in c_values_by_kind.items()
    }
    _minimize(train_df, [problem for group in problems.values() for problem in group])
    models = []
    for kind, c in settings:
        weights, objectives = zip(
            *(problem.optima[c] for problem in problems[kind]), strict=True
        )
        models.append(
            LinearClassifierModel(
                kind,
                vector_col,
                classes,
                seen_labels,
                np.vstack(weights),
                sum(objectives),
            )
        )
    return models


def predictions(models: Sequence[LinearClassifierModel]) -> Column:
    """Return an array column of each model's predicted class. All models must use the same input column."""
    model_params = [(np.array(model.seen), model.weights) for model in models]

    def predict(vectors: np.ndarray) -> np.ndarray:
        inputs = _add_intercept_row(vectors)
        return np.column_stack(
            [
                labels[(weights @ inputs).argmax(axis=0)]
                for labels, weights in model_params
            ]
        )

    return map_matrix(predict, "int", F.col(models[0].vector), rows=4096)


class _LossEvaluation(NamedTuple):
    """The total loss at the given weights, with an optional gradient and Hessian. All are independent of C."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray | None = None
    curvature: np.ndarray | None = None


class _ConvexProblem(ABC):
    """A convex problem solved along a regularisation path of increasing C.

    ``trials`` holds the candidate weights for the next pass. Derivatives are computed only if there is one trial.
    """

    max_iterations: int
    intercept_penalty: float

    def __init__(self, c_values: Sequence[float], labels: Sequence[int], width: int):
        if len(labels) * width > MAX_WEIGHTS:
            raise ValueError(
                f"Cannot fit more than {MAX_WEIGHTS:,} weights at once; reduce the vectors first."
            )
        self.pending = list(c_values)
        self.optima: dict[float, tuple[np.ndarray, float]] = {}
        self.labels = np.array(labels)[:, None]
        self.trials = [np.zeros((len(labels), width))]
        self._penalty = np.append(np.ones(width - 1), self.intercept_penalty)
        self._best: _LossEvaluation | None = None
        self._iterations = 0
        self._whole_steps = True

    @staticmethod
    @abstractmethod
    def loss(scores: np.ndarray, label_mask: np.ndarray) -> float:
        """Return the total loss for scores of shape (classes, rows)."""

    @staticmethod
    @abstractmethod
    def derivatives(
        scores: np.ndarray, label_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's gradient and Hessian (packed upper triangle) with respect to the scores."""

    def advance(self, evaluations: Sequence[_LossEvaluation]) -> None:
        """Accept the best trial and compute the next step, or backtrack if no trial improves the objective."""
        best = min(evaluations, key=self._objective)
        improved = self._best is None or self._objective(best) < self._objective(
            self._best
        )
        if improved and best.gradient is None:
            self.trials, self._whole_steps = [best.weights], best is evaluations[0]
            return
        self._iterations += 1
        if improved:
            self._best = best
            step = self._newton_step()
        else:
            step, self._whole_steps = (
                evaluations[-1].weights - self._best.weights
            ) * LINE_SEARCH_STEPS[1], False
        while not self._is_worthwhile(step):
            objective = self._objective(self._best)
            self.optima[self.pending.pop(0)] = (self._best.weights, objective)
            if not self.pending:
                return
            step, self._iterations = self._newton_step(), 0
        self.trials = [
            self._best.weights + step_size * step
            for step_size in LINE_SEARCH_STEPS[: 1 if self._whole_steps else None]
        ]

    def _objective(self, evaluation: _LossEvaluation) -> float:
        return float(
            self.pending[0] * evaluation.loss
            + (self._penalty * evaluation.weights**2).sum() / 2
        )

    def _slope(self) -> np.ndarray:
        return (
            self.pending[0] * self._best.gradient + self._penalty * self._best.weights
        )

    def _is_worthwhile(self, step: np.ndarray) -> bool:
        predicted_decrease = -(self._slope() * step).sum()
        return (
            predicted_decrease > TOLERANCE * self._objective(self._best)
            and self._iterations < self.max_iterations
        )

    def _newton_step(self) -> np.ndarray:
        num_classes, width = self._best.weights.shape
        blocks = (self.pending[0] * self._best.curvature)[
            :, _upper_triangle_index_map(width)
        ][_upper_triangle_index_map(num_classes)]
        hessian = blocks.transpose(0, 2, 1, 3).reshape(
            num_classes * width, num_classes * width
        )
        # The objective is invariant to shifting all unpenalised intercepts; light damping keeps the Hessian invertible.
        hessian[np.diag_indices_from(hessian)] += np.tile(
            self._penalty, num_classes
        ) + 1e-12 * (1 + hessian.diagonal())
        return np.linalg.solve(hessian, -self._slope().ravel()).reshape(
            num_classes, width
        )


class _Softmax(_ConvexProblem):
    max_iterations = MAX_ITERATIONS[LOGISTIC]
    intercept_penalty = 0.0

    @staticmethod
    def loss(scores: np.ndarray, label_mask: np.ndarray) -> float:
        return -_log_softmax(scores)[label_mask].sum()

    @staticmethod
    def derivatives(
        scores: np.ndarray, label_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probabilities = np.exp(_log_softmax(scores))
        i, j = np.triu_indices(len(probabilities))
        return probabilities - label_mask, probabilities[i] * (
            (i == j)[:, None] - probabilities[j]
        )


class _SquaredHinge(_ConvexProblem):
    max_iterations = MAX_ITERATIONS[SVM]
    intercept_penalty = 1.0

    @staticmethod
    def loss(scores: np.ndarray, label_mask: np.ndarray) -> float:
        return (np.maximum(0.0, 1 - np.where(label_mask, scores, -scores)) ** 2).sum()

    @staticmethod
    def derivatives(
        scores: np.ndarray, label_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        signs = np.where(label_mask, 1.0, -1.0)
        margin_violations = np.maximum(0.0, 1 - signs * scores)
        return -2 * signs * margin_violations, 2.0 * (margin_violations > 0)


def _minimize(df: DataFrame, problems: Sequence[_ConvexProblem]) -> None:
    while problems := [problem for problem in problems if problem.pending]:
        trials = [
            _TrialPoint(type(p), p.labels, weights, len(p.trials) == 1)
            for p in problems
            for weights in p.trials
        ]
        evaluations = iter(_evaluate_trials(df, trials))
        for problem in problems:
            problem.advance([next(evaluations) for _ in problem.trials])


class _TrialPoint(NamedTuple):
    problem: type[_ConvexProblem]
    labels: np.ndarray
    weights: np.ndarray
    with_derivatives: bool


def _evaluate_trials(
    df: DataFrame, trials: Sequence[_TrialPoint]
) -> list[_LossEvaluation]:
    """Evaluate the loss and any requested derivatives for all trials in a single pass over the data."""
    width = trials[0].weights.shape[1]
    num_pairs = width * (width + 1) // 2
    num_classes = np.array(
        [len(trial.labels) * trial.with_derivatives for trial in trials]
    )
    gradient_ends = np.cumsum(num_classes)
    hessian_ends = np.cumsum(num_classes * (num_classes + 1) // 2)
    end_offsets = np.cumsum(
        [len(trials), gradient_ends[-1] * width, hessian_ends[-1] * num_pairs]
    )

    def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
        inputs = _add_intercept_row(to_matrix(batch.column(0)))
        true_labels = batch.column(1).to_numpy()
        scored = [
            (trial, trial.weights @ inputs, trial.labels == true_labels)
            for trial in trials
        ]
        losses = np.array(
            [trial.problem.loss(*loss_args) for trial, *loss_args in scored]
        )
        derivatives = [
            trial.problem.derivatives(*loss_args)
            for trial, *loss_args in scored
            if trial.with_derivatives
        ]
        if not derivatives:
            return losses
        score_gradients, score_hessians = map(np.vstack, zip(*derivatives, strict=True))
        # Pairwise feature products are shared across trials, so one matrix multiplication computes all Hessians.
        products = evaluate_monomials(inputs.T, 2)[-num_pairs:]
        return np.concatenate(
            [losses, score_gradients @ inputs.T, score_hessians @ products.T], axis=None
        )

    sums = aggregate_rows(
        df, evaluate_batch, int(end_offsets[-1]), rows=256, use_idle_cores=False
    )
    losses, gradients, hessians = np.split(sums, end_offsets[:-1])
    gradients = np.split(gradients.reshape(-1, width), gradient_ends[:-1])
    hessians = np.split(hessians.reshape(-1, num_pairs), hessian_ends[:-1])
    return [
        _LossEvaluation(
            trial.weights, loss, *(derivatives if trial.with_derivatives else ())
        )
        for trial, loss, *derivatives in zip(
            trials, losses, gradients, hessians, strict=True
        )
    ]


def _upper_triangle_index_map(size: int) -> np.ndarray:
    """Map each entry of a symmetric matrix to its index in the packed upper triangle."""
    indices = np.zeros((size, size), np.int64)
    upper = np.triu_indices(size)
    indices[upper] = indices.T[upper] = np.arange(len(upper[0]))
    return indices


def _add_intercept_row(vectors: np.ndarray) -> np.ndarray:
    """Transpose to shape (features, samples) and append a row of ones for the intercept."""
    inputs = np.ones((vectors.shape[1] + 1, len(vectors)))
    inputs[:-1] = vectors.T
    return inputs


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=-2, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-2, keepdims=True))
