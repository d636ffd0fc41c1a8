"""Forward and backward passes of each layer, for one batch within a task.

Each layer returns its output and a backward function that backpropagates a gradient. A layer with
weights reads them from ``tensors`` under its name, and writes their gradients to ``gradients``.

Feature maps are laid out as (height, channel, width, batch). Three adjacent rows then form one
contiguous matrix, so a convolution is one matrix product per output row with no im2col copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np

Tensors = dict[str, np.ndarray]
LayerOutput = tuple[np.ndarray, Callable[[np.ndarray, Tensors], np.ndarray | None]]

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

# Elements per channel in one row of the smallest feature maps: width 8 times batch size 64.
_MIN_DOT_LENGTH = 512


@contextmanager
def short_buffers() -> Iterator[None]:
    """Temporarily shrink NumPy's ufunc buffer, since NumPy copies feature map rows shorter than the buffer."""
    previous_size = np.setbufsize(_MIN_DOT_LENGTH)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def dense(
    x: np.ndarray, tensors: Tensors, name: str, is_first: bool = False
) -> LayerOutput:
    weight = tensors[f"{name}.weight"]
    bias = tensors.get(f"{name}.bias")

    def backward(grad_output: np.ndarray, gradients: Tensors) -> np.ndarray | None:
        np.matmul(grad_output.T, x, out=gradients[f"{name}.weight"])
        if bias is not None:
            grad_output.sum(axis=0, out=gradients[f"{name}.bias"])
        return None if is_first else grad_output @ weight

    return x @ weight.T + (0 if bias is None else bias), backward


def convolution(
    x: np.ndarray, tensors: Tensors, name: str, is_first: bool = False
) -> LayerOutput:
    """Apply a 3x3 convolution with zero padding of 1 on every side.

    Each matrix product is padded only along its reduction axis; padding another would compute unused entries.
    """
    height, c_in, width, batch_size = x.shape
    c_out = len(tensors[f"{name}.bias"])
    # One row per (kernel column, output channel), one column per (kernel row, input channel).
    kernel = (
        tensors[f"{name}.weight"].transpose(3, 0, 2, 1).reshape(3 * c_out, 3 * c_in)
    )
    result = np.empty((height, c_out, width, batch_size), x.dtype)
    for row, out_row in enumerate(result):
        window, pad_top, pad_bottom = _get_row_window(row, height)
        in_rows = (
            np.pad(x[window], [(pad_top, pad_bottom), (0, 0), (0, 0), (0, 0)])
            if pad_top or pad_bottom
            else x[window]
        )
        left, middle, right = (kernel @ in_rows.reshape(3 * c_in, -1)).reshape(
            3, c_out, width, batch_size
        )
        out_row[:, 0] = middle[:, 0]
        np.add(left[:, :-1], middle[:, 1:], out=out_row[:, 1:])
        out_row[:, :-1] += right[:, 1:]
        out_row += _broadcast_per_channel(tensors[f"{name}.bias"])

    def backward(grad_output: np.ndarray, gradients: Tensors) -> np.ndarray | None:
        grad_kernel = np.zeros_like(kernel)
        grad_input = None if is_first else np.zeros_like(x)
        padded = np.pad(x, [(0, 0), (0, 0), (1, 1), (0, 0)])
        shifted = np.zeros((3, c_out, width + 2, batch_size), x.dtype)
        grad_partials = shifted.reshape(3 * c_out, -1)
        for row, grad_row in enumerate(grad_output):
            window, pad_top, pad_bottom = _get_row_window(row, height)
            cols = slice(pad_top * c_in, (3 - pad_bottom) * c_in)
            shifted[0, :, :-2] = shifted[1, :, 1:-1] = shifted[2, :, 2:] = grad_row
            grad_kernel[:, cols] += (
                grad_partials @ padded[window].reshape(-1, (width + 2) * batch_size).T
            )
            if not is_first:
                grad_input[window] += (
                    kernel[:, cols].T @ grad_partials[:, batch_size:-batch_size]
                ).reshape(-1, c_in, width, batch_size)
        gradients[f"{name}.weight"][:] = grad_kernel.reshape(
            3, c_out, 3, c_in
        ).transpose(1, 3, 2, 0)
        gradients[f"{name}.bias"][:] = _channel_sums(grad_output)
        return grad_input

    return result, backward


def batch_norm(
    x: np.ndarray, tensors: Tensors, name: str, training: bool
) -> LayerOutput:
    """Apply batch normalisation. Training uses the batch statistics and updates the running statistics."""
    running_mean = tensors[f"{name}.mean"]
    running_var = tensors[f"{name}.var"]
    count = x.size // len(running_mean)
    mean = _channel_sums(x) / count if training else running_mean
    x -= _broadcast_per_channel(mean)
    variance = _channel_sums(x, x) / count if training else running_var
    if training:
        running_mean += NORM_MOMENTUM * (mean - running_mean)
        running_var += NORM_MOMENTUM * (
            variance * (count / max(count - 1, 1)) - running_var
        )
    inv_std = 1 / np.sqrt(variance + NORM_EPSILON)
    scale = _broadcast_per_channel(tensors[f"{name}.weight"] * inv_std)

    def backward(grad_output: np.ndarray, gradients: Tensors) -> np.ndarray:
        grad_bias = gradients[f"{name}.bias"][:] = _channel_sums(grad_output)
        grad_weight = gradients[f"{name}.weight"][:] = (
            _channel_sums(grad_output, x) * inv_std
        )
        grad_output -= _broadcast_per_channel(grad_bias / count)
        grad_output -= np.multiply(
            x, _broadcast_per_channel(grad_weight * inv_std / count), out=x
        )
        return np.multiply(grad_output, scale, out=grad_output)

    result = x * scale
    return (
        np.add(result, _broadcast_per_channel(tensors[f"{name}.bias"]), out=result),
        backward,
    )


def rectify(x: np.ndarray) -> LayerOutput:
    mask = x > 0
    return np.multiply(x, mask, out=x), lambda grad_output, _: np.multiply(
        grad_output, mask, out=grad_output
    )


def pair_maximum(x: np.ndarray, axis: int) -> LayerOutput:
    """Max-pool one axis with size 2 and stride 2. Applying this to both spatial axes gives 2x2 max pooling."""
    even, odd = ((slice(None),) * axis + (slice(start, None, 2),) for start in (0, 1))

    def backward(grad_output: np.ndarray, _: Tensors) -> np.ndarray:
        grad_input = np.empty_like(x)
        np.multiply(grad_output, x[even] >= x[odd], out=grad_input[even])
        np.subtract(grad_output, grad_input[even], out=grad_input[odd])
        return grad_input

    return np.maximum(x[even], x[odd]), backward


def flatten(x: np.ndarray) -> LayerOutput:
    """Flatten feature maps to one vector per image, in (channel, height, width) order."""
    batch_first = x.transpose(3, 1, 0, 2)

    def backward(grad_output: np.ndarray, _: Tensors) -> np.ndarray:
        return np.ascontiguousarray(
            grad_output.reshape(batch_first.shape).transpose(2, 1, 3, 0)
        )

    return batch_first.reshape(len(batch_first), -1), backward


def dropout(x: np.ndarray, share: float, random: np.random.Generator) -> LayerOutput:
    scaled_mask = ((random.random(x.shape) >= share) / (1 - share)).astype(x.dtype)
    return x * scaled_mask, lambda grad_output, _: grad_output * scaled_mask


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean softmax cross-entropy of a batch and its gradient with respect to the logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probabilities = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    label_indices = np.arange(len(labels)), labels
    gradient = np.exp(log_probabilities)
    gradient[label_indices] -= 1
    return float(-log_probabilities[label_indices].mean()), gradient / len(labels)


def _get_row_window(row: int, height: int) -> tuple[slice, int, int]:
    """Return the in-bounds slice of the three-row window around ``row``, and its top and bottom padding."""
    pad_top = int(row == 0)
    pad_bottom = int(row == height - 1)
    return slice(row - 1 + pad_top, row + 2 - pad_bottom), pad_top, pad_bottom


def _broadcast_per_channel(values: np.ndarray) -> np.ndarray:
    return values[:, None, None]


def _channel_sums(x: np.ndarray, factor: np.ndarray | None = None) -> np.ndarray:
    flat_rows = x.reshape(*x.shape[:2], -1)
    weights = (
        np.ones(flat_rows.shape[2], x.dtype)
        if factor is None
        else factor.reshape(flat_rows.shape)
    )
    return np.vecdot(flat_rows, weights).sum(axis=0)
