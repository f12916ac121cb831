"""Base classes for using dataclasses as `pyspark.ml` stages in `Pipeline` and `PipelineModel`."""

import dataclasses
import importlib
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskframe.sources import files

# `PipelineModel.load` reads a stage's class name from this file.
_METADATA_FILE = "metadata/part-00000"
_TRUSTED_PACKAGES = ("riskframe.", "pyspark.ml.")


class Learner(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class Step(Model, MLWritable, MLReadable):
    """A transformer that holds all of its state in dataclass fields.

    `save` writes DataFrame fields as Parquet, nested models in their own format and all other fields as JSON.
    The JSON is written last, so an incomplete save cannot be loaded.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _DataclassTransformerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassTransformerReader(cls)


def _qualified_class_name(obj: Any) -> str:
    return f"{type(obj).__module__}.{type(obj).__name__}"


def _import_class(name: str) -> type:
    if not name.startswith(_TRUSTED_PACKAGES):
        raise ValueError(f"refusing to load a model of the unknown class {name}")
    module_name, _, class_name = name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)


class _DataclassTransformerWriter(MLWriter):
    def __init__(self, step: Step):
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _qualified_class_name(self.step),
            "values": {},
            "tables": {},
            "models": {},
        }
        for field in dataclasses.fields(self.step):
            name = field.name
            value = getattr(self.step, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                metadata["tables"][name] = value.schema.jsonValue()
            elif isinstance(value, MLWritable):
                value.save(f"{path}/{name}")
                metadata["models"][name] = _qualified_class_name(value)
            else:
                metadata["values"][name] = value
        files.write_json(self.sparkSession, f"{path}/{_METADATA_FILE}", metadata)


class _DataclassTransformerReader(MLReader):
    def __init__(self, expected_cls: type[Step]):
        super().__init__()
        self.expected = expected_cls

    def load(self, path: str) -> Step:
        spark = self.sparkSession
        if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
            raise FileNotFoundError(
                f"no complete {self.expected.__name__} is saved at {path}"
            )
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        saved_cls = _import_class(metadata["class"])
        if not issubclass(saved_cls, self.expected):
            raise TypeError(
                f"{path} holds a {saved_cls.__name__}, not a {self.expected.__name__}"
            )
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in metadata["tables"].items()
        }
        models = {
            name: _import_class(class_name).load(f"{path}/{name}")
            for name, class_name in metadata["models"].items()
        }
        return saved_cls(**metadata["values"], **tables, **models)
