"""Test network computations, data-parallel training and checkpoints on images small enough to check by hand."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pytest import approx

from fitloom.operators.images import ImageFormat
from fitloom.operators.networks import layers
from fitloom.operators.networks.architectures import ConvNet, TwoLayerNet, is_trainable
from tests.helpers import columns, rows

IMAGE_FORMAT = ImageFormat(8, 8, padding=1)
CONV_NET = ConvNet(base=4, hidden=16, classes=4, form=IMAGE_FORMAT)
DENSE_NET = TwoLayerNet(hidden=12, classes=4, form=IMAGE_FORMAT)
N_TRAIN = 330


@pytest.fixture(scope="module")
def images(spark):
    """Return noisy images with the class encoded in the brightness of the first two channels."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 4, 400, dtype=np.int32)
    class_signal = np.column_stack([labels % 2, labels // 2, 0 * labels]).repeat(
        64, axis=1
    )
    pixels = (
        rng.integers(0, 150, (400, IMAGE_FORMAT.size)) + 100 * class_signal
    ).astype(np.int16)
    splits = ["train"] * N_TRAIN + ["val"] * 40 + ["test"] * 30
    return spark.createDataFrame(
        pa.table(
            {
                "row_id": np.arange(400),
                "split": splits,
                "label": labels,
                "pixels": list(pixels),
            }
        )
    )


def test_parameter_counts():
    assert (ConvNet().parameters, ConvNet(use_bn=False).parameters) == (
        3_249_994,
        3_248_202,
    )
    assert (TwoLayerNet().parameters, TwoLayerNet(bias=False).parameters) == (
        12_332_010,
        12_328_000,
    )


def test_initial_weights_are_scaled_by_fan_in():
    rng = np.random.default_rng(0)
    assert ConvNet().start("cnn.conv2.weight", rng).var() == approx(
        2 / (64 * 9), rel=0.05
    )
    assert not ConvNet().start("cnn.fc1.bias", rng).any()
    assert TwoLayerNet(50, init="normal").start("mlp.fc1.weight", rng).var() == approx(
        2 / 3072, rel=0.05
    )
    assert np.abs(TwoLayerNet().start("mlp.fc1.bias", rng)).max() == approx(
        3072**-0.5, rel=0.01
    )


@pytest.mark.parametrize(
    "network",
    [
        CONV_NET,
        replace(CONV_NET, use_bn=False),
        DENSE_NET,
        replace(DENSE_NET, bias=False),
    ],
    ids=repr,
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    tensors = {
        name: network.start(name, rng) + rng.normal(0, 0.1, shape)
        for name, shape in network.shapes().items()
    }
    inputs = rng.normal(size=(5, 3, 8, 8))
    labels = rng.integers(0, 4, 5)
    inputs[0] = 0.5
    gradients = {
        name: np.empty_like(tensor)
        for name, tensor in tensors.items()
        if is_trainable(name)
    }

    def compute_loss(overrides, gradients_out=None):
        return network.loss(
            inputs.copy(),
            labels,
            tensors | overrides,
            np.random.default_rng(2),
            gradients_out,
        )

    compute_loss({}, gradients)
    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_diff = (
            compute_loss({name: tensors[name] + delta})
            - compute_loss({name: tensors[name] - delta})
        ) / 2
        assert (gradient * delta).sum() == approx(
            central_diff, rel=1e-4, abs=1e-13
        ), name


def test_batch_norm_updates_running_statistics_with_momentum():
    inputs = np.random.default_rng(0).normal(3, 2, (2, 1, 2, 4))
    tensors = {
        "n.weight": np.ones(1),
        "n.bias": np.zeros(1),
        "n.mean": np.zeros(1),
        "n.var": np.ones(1),
    }
    result, _ = layers.batch_norm(inputs.copy(), tensors, "n", training=True)
    assert_allclose(result, (inputs - inputs.mean()) / np.sqrt(inputs.var() + 1e-5))
    assert (*tensors["n.mean"], *tensors["n.var"]) == approx(
        (0.1 * inputs.mean(), 0.9 + 0.1 * inputs.var(ddof=1))
    )
