"""Base classes for using dataclasses as ``pyspark.ml`` stages, and persistence for fitted pipelines.

The library's estimators and models can be combined with MLlib and custom stages in a ``Pipeline``.
"""

from __future__ import annotations

import io
import json
from dataclasses import dataclass, fields

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.splits import filter_splits
from fitloom.sources.files import Folder
from fitloom.sources.versions import CommitLog

METADATA_FILE = "metadata/part-00000"
ARRAYS_FILE = "arrays.npz"


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator whose parameters are dataclass fields. Subclasses implement ``_fit``."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class Fitted(Model, MLWritable, MLReadable):
    """A model that persists its fields (JSON values or NumPy arrays). Subclasses implement ``_transform``."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: Fitted):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        values = {
            field.name: getattr(self.model, field.name) for field in fields(self.model)
        }
        arrays = {
            name: values.pop(name)
            for name in list(values)
            if isinstance(values[name], np.ndarray)
        }
        model_cls = type(self.model)
        metadata = {
            "class": f"{model_cls.__module__}.{model_cls.__name__}",
            "uid": self.model.uid,
            "fields": values,
        }
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        folder = Folder(self.sparkSession, path)
        folder.write_bytes(ARRAYS_FILE, buffer.getvalue())
        folder.write_bytes(METADATA_FILE, json.dumps(metadata).encode())


class _ModelReader(MLReader):
    def __init__(self, kind: type[Fitted]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Fitted:
        folder = Folder(self.sparkSession, path)
        arrays = np.load(io.BytesIO(folder.read_bytes(ARRAYS_FILE)), allow_pickle=False)
        return self.kind(
            **json.loads(folder.read_bytes(METADATA_FILE))["fields"], **arrays
        )


@dataclass(eq=False)
class FitOnSplits(Learner):
    """Fit a stage on the given splits only. The fitted pipeline still transforms all rows."""

    splits: tuple[str, ...]
    stage: Estimator

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self.stage.fit(filter_splits(dataset, *self.splits))


def make_pipeline(*stages: Estimator | Transformer) -> Pipeline:
    """Build a ``Pipeline`` in which each stage is fitted on the output of the preceding stages."""
    return Pipeline(stages=list(stages))


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a new version of a model or fitted pipeline. The previous version stays loadable until the commit."""
    CommitLog(spark, path).add(model.write().session(spark).save, {})


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load the latest model saved to ``path`` by ``save_model``. No training data is needed."""
    commit_log = CommitLog(spark, path)
    if (latest_commit := commit_log.latest()) is None:
        raise FileNotFoundError(f"No complete model at {path}.")
    return DefaultParamsReader.loadParamsInstance(
        commit_log.location(latest_commit), spark
    )
