"""Save and load fitted stages in Spark ML's layout: ``metadata`` and Parquet ``data``."""

import json
import time
from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tallyfit.sources import storage

_METADATA_FILE = "metadata/part-00000"


class StoredSettings(DefaultParamsReadable, MLWritable):
    """A stage fully defined by its params. It can be saved on its own or in a Pipeline."""

    def write(self) -> MLWriter:
        """Return a writer; call ``overwrite()`` on it to replace existing output."""
        return _MetadataWriter(self)


class StoredModel(Model, StoredSettings):
    """A model that persists its fitted values as a table alongside its params."""

    DATA_SCHEMA: str

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted values as a DataFrame with schema ``DATA_SCHEMA``."""

    @classmethod
    @abstractmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Create a model with the given fitted values and default params."""

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved by this class."""
        return _ModelReader(cls)


def _class_name(stage_type: type) -> str:
    return f"{stage_type.__module__}.{stage_type.__name__}"


class _MetadataWriter(MLWriter):
    """Writes the single metadata line directly, avoiding the job Spark's default writer runs."""

    def __init__(self, stage: Params):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage, spark = self._stage, self.sparkSession
        params = {param.name: value for param, value in stage.extractParamMap().items()}
        metadata = {
            "class": _class_name(type(stage)),
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {name: params[name] for name in params if stage.isSet(name)},
            "defaultParamMap": {
                name: params[name] for name in params if not stage.isSet(name)
            },
        }
        storage.create_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata))
        if isinstance(stage, StoredModel):
            stage.to_table(spark).write.parquet(f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> StoredModel:
        metadata = json.loads(
            storage.read_text(self.sparkSession, f"{path}/{_METADATA_FILE}")
        )
        if metadata["class"] != _class_name(self.cls):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self.cls.__name__}"
            )
        df = self.sparkSession.read.schema(self.cls.DATA_SCHEMA).parquet(f"{path}/data")
        model = self.cls.from_table(df)._resetUid(metadata["uid"])
        self.getAndSetParams(model, metadata)
        return model
