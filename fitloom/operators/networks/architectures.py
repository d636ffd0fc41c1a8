"""MLP and CNN image classifiers: tensor shapes, weight initialisation, and forward and backward passes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

from fitloom.operators.images import DEFAULT_IMAGE_FORMAT, ImageFormat
from fitloom.operators.networks import layers
from fitloom.operators.networks.layers import LayerOutput, Tensors

Shapes = dict[str, tuple[int, ...]]


def is_trainable(tensor_name: str) -> bool:
    """Return whether a tensor is trainable; batch norm running statistics are not."""
    return not tensor_name.endswith((".mean", ".var"))


class Network(ABC):
    """A stateless network architecture. Weights are passed in, so training runs can share one instance."""

    classes: int
    form: ImageFormat
    # Validation batch size: large enough to amortise a pass over the weights while keeping memory use low.
    images_at_once = 64

    @abstractmethod
    def shapes(self) -> Shapes:
        """Return the shape of every tensor, keyed by name."""

    @abstractmethod
    def start(self, name: str, random: np.random.Generator) -> np.ndarray:
        """Return the initial value of the named tensor."""

    @abstractmethod
    def _steps(
        self, tensors: Tensors, random: np.random.Generator | None
    ) -> Iterator[Callable[[np.ndarray], LayerOutput]]:
        """Yield the layers that map normalised images to logits; ``random`` is passed only during training."""

    @property
    def parameters(self) -> int:
        return sum(
            math.prod(shape)
            for name, shape in self.shapes().items()
            if is_trainable(name)
        )

    @layers.short_buffers()
    def scores(self, inputs: np.ndarray, tensors: Tensors) -> np.ndarray:
        """Compute logits without dropout and with running statistics, so no image affects another."""
        for layer in self._steps(tensors, None):
            inputs, _ = layer(inputs)
        return inputs

    @layers.short_buffers()
    def loss(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        tensors: Tensors,
        random: np.random.Generator,
        gradients: Tensors | None = None,
    ) -> float:
        """Compute the mean loss of a training batch, and backpropagate into ``gradients`` if provided."""
        backward_fns = []
        for layer in self._steps(tensors, random):
            inputs, backward = layer(inputs)
            backward_fns.append(backward)
        loss, grad_output = layers.cross_entropy(inputs, labels)
        while gradients is not None and backward_fns:
            grad_output = backward_fns.pop()(grad_output, gradients)
        return loss

    def check(self, tensors: Tensors) -> None:
        for name, shape in self.shapes().items():
            if _shape_of(tensors, name) != shape:
                raise ValueError(
                    f"Tensor {name} has the shape {list(tensors[name].shape)}, not {list(shape)}."
                )


@dataclass(frozen=True)
class TwoLayerNet(Network):
    """An MLP over flattened images, with one ReLU hidden layer and a dense output layer.

    Weight initialisation is 'normal' with variance 2 / fan-in (He et al., 2015), or 'uniform' within
    1 / sqrt(fan-in) of zero. Biases always use uniform initialisation.
    """

    hidden: int = 4000
    bias: bool = True
    init: str = "uniform"
    classes: int = 10
    form: ImageFormat = DEFAULT_IMAGE_FORMAT
    images_at_once = 512

    def __post_init__(self) -> None:
        if self.init not in ("normal", "uniform"):
            raise ValueError(
                f"Unknown start {self.init!r}; choose 'normal' or 'uniform'."
            )

    @classmethod
    def matching(cls, tensors: Tensors, **kwargs) -> TwoLayerNet:
        """Infer the architecture from saved tensors; raise if one is missing or has the wrong shape."""
        network = cls(hidden=_shape_of(tensors, "mlp.fc1.weight")[0], **kwargs)
        network.check(tensors)
        return network

    def shapes(self) -> Shapes:
        fc1_shapes = _layer_shapes(
            "mlp.fc1", self.hidden, self.form.size, bias=self.bias
        )
        return fc1_shapes | _layer_shapes(
            "mlp.fc2", self.classes, self.hidden, bias=self.bias
        )

    def start(self, name: str, random: np.random.Generator) -> np.ndarray:
        shape = self.shapes()[name]
        if self.init == "normal" and name.endswith(".weight"):
            return _he_normal_init(shape, random)
        fan_in = self.shapes()[name.replace(".bias", ".weight")][1]
        return (2 * random.random(shape, np.float32) - 1) / math.sqrt(fan_in)

    def _steps(
        self, tensors: Tensors, random: np.random.Generator | None
    ) -> Iterator[Callable[[np.ndarray], LayerOutput]]:
        yield lambda images: layers.dense(
            images.reshape(len(images), -1), tensors, "mlp.fc1", is_first=True
        )
        yield layers.rectify
        yield partial(layers.dense, tensors=tensors, name="mlp.fc2")


@dataclass(frozen=True)
class ConvNet(Network):
    """Three conv-conv-pool blocks with 1, 2 and 4 times ``base`` channels, followed by two dense layers."""

    base: int = 64
    dropout: float = 0.3
    use_bn: bool = True
    hidden: int = 512
    classes: int = 10
    form: ImageFormat = DEFAULT_IMAGE_FORMAT

    def __post_init__(self) -> None:
        if (
            self.base < 1
            or not 0 <= self.dropout < 1
            or self.form.height % 8
            or self.form.width % 8
        ):
            raise ValueError(
                "Need a positive base, a dropout share below 1, and image sides divisible by 8."
            )

    @classmethod
    def matching(cls, tensors: Tensors, **kwargs) -> ConvNet:
        """Infer the architecture from saved tensors; raise if one is missing or has the wrong shape."""
        base, hidden = (
            _shape_of(tensors, f"cnn.{layer}.weight")[0] for layer in ("conv1", "fc1")
        )
        network = cls(base=base, hidden=hidden, **kwargs)
        network.check(tensors)
        return network

    def shapes(self) -> Shapes:
        shapes, in_channels = {}, self.form.channels
        for index, multiplier in enumerate((1, 1, 2, 2, 4, 4), start=1):
            out_channels = multiplier * self.base
            shapes |= _layer_shapes(f"cnn.conv{index}", out_channels, in_channels, 3, 3)
            if self.use_bn:
                shapes |= {
                    f"cnn.bn{index}.{suffix}": (out_channels,)
                    for suffix in ("weight", "bias", "mean", "var")
                }
            in_channels = out_channels
        shapes |= _layer_shapes(
            "cnn.fc1",
            self.hidden,
            in_channels * (self.form.height // 8) * (self.form.width // 8),
        )
        return shapes | _layer_shapes("cnn.fc2", self.classes, self.hidden)

    def start(self, name: str, random: np.random.Generator) -> np.ndarray:
        shape = self.shapes()[name]
        if len(shape) > 1:
            return _he_normal_init(shape, random)
        return np.full(shape, name.endswith((".weight", ".var")), np.float32)

    def _steps(
        self, tensors: Tensors, random: np.random.Generator | None
    ) -> Iterator[Callable[[np.ndarray], LayerOutput]]:
        yield lambda images: (
            np.ascontiguousarray(self.form.unflatten(images).transpose(2, 1, 3, 0)),
            lambda *_: None,
        )
        for index in range(1, 7):
            yield partial(
                layers.convolution,
                tensors=tensors,
                name=f"cnn.conv{index}",
                is_first=index == 1,
            )
            if self.use_bn:
                yield partial(
                    layers.batch_norm,
                    tensors=tensors,
                    name=f"cnn.bn{index}",
                    training=random is not None,
                )
            if index % 2 == 0:
                # Max pooling before ReLU gives the same values with a quarter of the ReLU work.
                yield partial(layers.pair_maximum, axis=0)
                yield partial(layers.pair_maximum, axis=2)
            yield layers.rectify
        yield layers.flatten
        yield partial(layers.dense, tensors=tensors, name="cnn.fc1")
        yield layers.rectify
        if random is not None:
            yield partial(layers.dropout, share=self.dropout, random=random)
        yield partial(layers.dense, tensors=tensors, name="cnn.fc2")


def _layer_shapes(name: str, out_dim: int, *in_dims: int, bias: bool = True) -> Shapes:
    return {f"{name}.weight": (out_dim, *in_dims)} | (
        {f"{name}.bias": (out_dim,)} if bias else {}
    )


def _he_normal_init(shape: tuple[int, ...], random: np.random.Generator) -> np.ndarray:
    return random.standard_normal(shape, np.float32) * math.sqrt(
        2 / math.prod(shape[1:])
    )


def _shape_of(tensors: Tensors, name: str) -> tuple[int, ...]:
    if name not in tensors:
        raise ValueError(f"Tensor {name} is absent from the stored weights.")
    return tensors[name].shape
