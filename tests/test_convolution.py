"""Test the convolution layer's boundary handling and multiplication count."""

from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from fitloom.operators.networks import layers

INPUTS, OUTPUTS, IMAGES = 2, 5, 3


def make_integer_inputs(rows, columns):
    """Return integer-valued feature maps, parameters and an upstream gradient, so sums are exact in any order."""
    shapes = [
        (rows, INPUTS, columns, IMAGES),
        (OUTPUTS, INPUTS, 3, 3),
        OUTPUTS,
        (rows, OUTPUTS, columns, IMAGES),
    ]
    rng = np.random.default_rng(0)
    inputs, weight, bias, grad_output = (
        rng.integers(-9, 10, shape).astype(np.float32) for shape in shapes
    )
    return inputs, {"c.weight": weight, "c.bias": bias}, grad_output


@pytest.mark.parametrize(("rows", "columns"), [(1, 1), (1, 4), (4, 1), (2, 2), (5, 8)])
def test_output_and_gradients_match_zero_padded_reference(rows, columns):
    inputs, params, grad_output = make_integer_inputs(rows, columns)
    gradients = {name: np.empty_like(param) for name, param in params.items()}
    output, backward = layers.convolution(inputs, params, "c")
    grad_input = backward(grad_output, gradients)

    padded = np.pad(inputs, [(1, 1), (0, 0), (1, 1), (0, 0)])
    expected = np.zeros_like(grad_output) + params["c.bias"][:, None, None]
    grad_padded = np.zeros_like(padded)
    for i, j in product(range(3), repeat=2):
        window = np.s_[i : i + rows, :, j : j + columns]
        weight = params["c.weight"][..., i, j]
        expected += np.einsum("oc,ycxn->yoxn", weight, padded[window])
        grad_padded[window] += np.einsum("oc,yoxn->ycxn", weight, grad_output)
        assert_array_equal(
            gradients["c.weight"][..., i, j],
            np.einsum("yoxn,ycxn->oc", grad_output, padded[window]),
        )
    assert_array_equal(output, expected)
    assert_array_equal(grad_input, grad_padded[1:-1, :, 1:-1])
    assert_array_equal(gradients["c.bias"], grad_output.sum(axis=(0, 2, 3)))


def test_kernel_is_applied_only_at_in_bounds_positions():
    multiplications = []

    class MatmulCountingArray(np.ndarray):
        def __matmul__(self, other):
            multiplications.append(self.size * other.shape[1])
            return np.asarray(self) @ other

    inputs, params, grad_output = make_integer_inputs(8, 8)
    max_multiplications = params["c.weight"].size * 8 * 8 * IMAGES
    _, backward = layers.convolution(
        inputs, params | {"c.weight": params["c.weight"].view(MatmulCountingArray)}, "c"
    )
    assert 0 < sum(multiplications) <= max_multiplications
    multiplications.clear()
    backward(
        grad_output, {name: np.empty_like(param) for name, param in params.items()}
    )
    assert 0 < sum(multiplications) < max_multiplications
