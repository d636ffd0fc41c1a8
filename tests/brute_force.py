"""Single-machine reference implementations of the models, written for clarity. The Spark jobs must match them."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np

MEANS = np.array([0.4914, 0.4822, 0.4465])[:, None, None]
STDS = np.array([0.2023, 0.1994, 0.2010])[:, None, None]


def expand_polynomial(x: np.ndarray, degree: int) -> np.ndarray:
    monomials = [
        c
        for size in range(1, degree + 1)
        for c in combinations_with_replacement(range(x.shape[1]), size)
    ]
    return np.column_stack([x[:, factors].prod(axis=1) for factors in monomials])


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean())[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def polynomial_predictions(
    x: np.ndarray, y: np.ndarray, train_mask: np.ndarray, degree: int
) -> np.ndarray:
    terms = expand_polynomial(x, degree)
    scale = np.where(
        np.ptp(terms[train_mask], axis=0) > 0, terms[train_mask].std(axis=0), 1.0
    )
    terms = (terms - terms[train_mask].mean(axis=0)) / scale
    intercept, weights = least_squares(terms[train_mask], y[train_mask])
    return intercept + terms @ weights


def scores(actual: np.ndarray, predicted: np.ndarray) -> dict[str, float]:
    mse = np.mean((actual - predicted) ** 2)
    return {
        "mse": mse,
        "rmse": mse**0.5,
        "mae": np.abs(actual - predicted).mean(),
        "r2": 1 - mse / actual.var(),
    }


def neighbors(
    queries: np.ndarray, candidates: np.ndarray, k: int, places: int = 9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest neighbors. Candidates must be sorted by id."""
    squared_distances = np.array(
        [((candidates - query) ** 2).sum(axis=1) for query in queries]
    )
    nearest = squared_distances.round(places).argsort(axis=1, kind="stable")[:, :k]
    return nearest, np.sqrt(np.take_along_axis(squared_distances, nearest, axis=1))


def votes(labels: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(row, minlength=10) for row in labels])


def standardize(pixels: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    return (pixels - pixels[train_mask].mean(axis=0)) / (
        pixels[train_mask].std(axis=0) + 1e-8
    )


def principal_coordinates(
    pixels: np.ndarray, train_mask: np.ndarray, k: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    features = standardize(pixels, train_mask)
    if train_mask.sum() < features.shape[1]:
        _, singular_values, components = np.linalg.svd(
            features[train_mask], full_matrices=False
        )
        variances = singular_values**2
    else:
        variances, eigenvectors = np.linalg.eigh(
            features[train_mask].T @ features[train_mask]
        )
        variances = variances[::-1]
        components = eigenvectors.T[::-1]
    variance_ratios = (variances / variances.sum())[:k]
    components = components[:k][variance_ratios >= 1e-9]
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    return features @ components.T, variance_ratios[variance_ratios >= 1e-9]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def classifier_objective(
    model_type: str, weights: np.ndarray, x: np.ndarray, y: np.ndarray, c: float
) -> tuple[float, np.ndarray]:
    """Return a linear classifier's objective value and gradient. The last column of weights holds the intercepts."""
    inputs = np.column_stack([x, np.ones(len(x))])
    one_hot = y[:, None] == np.unique(y)
    if model_type == "logistic":
        probs = softmax(inputs @ weights.T)
        penalised = weights * np.append(np.ones(x.shape[1]), 0)
        return (penalised**2).sum() / 2 - c * np.log(
            probs[one_hot]
        ).sum(), penalised + c * (probs - one_hot).T @ inputs
    signs = np.where(one_hot, 1, -1)
    hinge_losses = np.maximum(0, 1 - signs * (inputs @ weights.T))
    return (weights**2).sum() / 2 + c * (hinge_losses**2).sum(), weights - 2 * c * (
        signs * hinge_losses
    ).T @ inputs


def normalize(pixels: np.ndarray) -> np.ndarray:
    return ((pixels.reshape(-1, 3, 32, 32) / 255 - MEANS) / STDS).astype(np.float32)


def move(
    pixels: np.ndarray, flipped: bool = False, offset_y: int = 4, offset_x: int = 4
) -> np.ndarray:
    padded = np.zeros((3, 40, 40), pixels.dtype)
    padded[:, 4:36, 4:36] = pixels.reshape(3, 32, 32)[:, :, :: -1 if flipped else 1]
    return padded[:, offset_y : offset_y + 32, offset_x : offset_x + 32].ravel()


def dense_scores(
    inputs: np.ndarray, tensors: dict[str, np.ndarray], prefix: str = "mlp"
) -> np.ndarray:
    def apply_linear(values: np.ndarray, name: str) -> np.ndarray:
        return values @ tensors[f"{prefix}.{name}.weight"].T.astype(
            float
        ) + tensors.get(f"{prefix}.{name}.bias", 0)

    return apply_linear(
        np.maximum(0, apply_linear(inputs.reshape(len(inputs), -1), "fc1")), "fc2"
    )


def convolutional_scores(
    inputs: np.ndarray, tensors: dict[str, np.ndarray]
) -> np.ndarray:
    features = inputs.astype(float)
    for n in range(1, 7):
        patches = np.lib.stride_tricks.sliding_window_view(
            np.pad(features, [(0, 0), (0, 0), (1, 1), (1, 1)]), (3, 3), (2, 3)
        )
        features = np.einsum(
            "ncyxij,ocij->noyx", patches, tensors[f"cnn.conv{n}.weight"], optimize=True
        )
        features += tensors[f"cnn.conv{n}.bias"][:, None, None]
        weight, bias, mean, var = (
            tensors[f"cnn.bn{n}.{param}"][:, None, None]
            for param in ("weight", "bias", "mean", "var")
        )
        features = np.maximum(
            0, (features - mean) / np.sqrt(var + 1e-5) * weight + bias
        )
        if n % 2 == 0:
            features = features.reshape(
                *features.shape[:2], features.shape[2] // 2, 2, -1, 2
            ).max(axis=(3, 5))
    return dense_scores(features, tensors, "cnn")
