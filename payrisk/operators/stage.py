"""Base class and persistence for this library's ``pyspark.ml`` stages.

A stage is a dataclass. Its DataFrame fields are saved as Parquet and its other fields as JSON, so state that grows
with the data (customer aggregates, imputation donors, tree nodes) is never collected to the driver. Stages work in
a ``Pipeline`` and can be saved and loaded as part of it or individually.
"""

from __future__ import annotations

import dataclasses
from functools import partial
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payrisk.runtime import run_concurrently
from payrisk.sources.files import FilePath

Saved = TypeVar("Saved", bound=MLWritable)

_METADATA_FILE = "metadata/part-00000"
_STAGE_CLASSES: dict[str, type[Stage]] = {}


def _class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"


class Stage(MLWritable, MLReadable):
    """Persistence mixin for an ``Estimator``, ``Transformer`` or ``Model`` declared as a dataclass."""

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        _STAGE_CLASSES[_class_name(cls)] = cls

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        values, schemas = {}, {}
        for field in dataclasses.fields(self._stage):
            value = getattr(self._stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                schemas[field.name] = value.schema.jsonValue()
            else:
                values[field.name] = value
        metadata = {
            "class": _class_name(type(self._stage)),
            "values": values,
            "tables": schemas,
        }
        (FilePath(self.sparkSession, path) / _METADATA_FILE).write_json(metadata)


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        return load_stage(self.sparkSession, path)


def is_saved_stage(spark: SparkSession, path: str) -> bool:
    return "metadata" in FilePath(spark, path).entries()


def load_stage(spark: SparkSession, path: str) -> Stage:
    """Load a saved stage of any class."""
    metadata = (
        (FilePath(spark, path) / _METADATA_FILE).require("saved model").read_json()
    )
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{path}/{name}")
        for name, schema in metadata["tables"].items()
    }
    return _STAGE_CLASSES[metadata["class"]](**metadata["values"], **tables)


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    """Save a pipeline of stages for ``load_pipeline``. Unlike ``PipelineModel.save``, the write is atomic."""
    with FilePath(spark, path).publishing() as staging_path:
        writers = (stage.write().session(spark) for stage in pipeline.stages)
        run_concurrently(
            spark,
            *(
                partial(writer.save, f"{staging_path}/{i}")
                for i, writer in enumerate(writers)
            ),
        )


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    stage_count = len(FilePath(spark, path).require("saved pipeline").entries())
    return PipelineModel([load_stage(spark, f"{path}/{i}") for i in range(stage_count)])


def save_and_reload(spark: SparkSession, model: Saved, path: str) -> Saved:
    """Save a stage or pipeline and return the reloaded copy, which matches what later runs will load."""
    model.write().session(spark).save(path)
    return type(model).read().session(spark).load(path)
