"""Feature steps as ``pyspark.ml`` stages, to save a fitted pipeline and apply it elsewhere.

``TableFunction`` makes a stage of any named function from DataFrame to
DataFrame.  ``FeatureRows`` fits means and vocabulary; both stay tables, in the
fitted stage as on disk, so the vocabulary can be of any size.
"""

from __future__ import annotations

import importlib
import os
from collections.abc import Callable

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.numeric import fill_value
from ledgerline.operators.features import FeatureState, fit_features


class _StageWriter(MLWriter):
    """Writes a stage's class and id, and what its ``save_parts`` returns or writes itself."""

    def __init__(self, stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        extra = self.stage.save_parts(path)
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, extraMetadata=extra)


class _StageReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind.load_parts(self.sparkSession, path, metadata)
        stage._resetUid(metadata["uid"])
        return stage


class _SavedStage(MLWritable, MLReadable):
    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class TableFunction(Transformer, _SavedStage):
    """A stage that applies ``func`` to the whole DataFrame.

    To be saved, ``func`` must be a function of some module, which loads it again.
    """

    def __init__(self, func: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.func = func

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.func)

    def save_parts(self, path: str) -> dict:
        module, name = self.func.__module__, self.func.__qualname__
        if getattr(importlib.import_module(module), name, None) is not self.func:
            raise ValueError(f"{name} can't be loaded from {module}, so it can't be saved")
        return {"module": module, "function": name}

    @staticmethod
    def load_parts(spark, path: str, metadata: dict) -> TableFunction:
        return TableFunction(getattr(importlib.import_module(metadata["module"]), metadata["function"]))


class FeatureRowsModel(Model, _SavedStage):
    """Turns lines into (line_id, positions, values), with means and vocabulary from the fit."""

    def __init__(self, state: FeatureState):
        super().__init__()
        self.state = state

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = self.state.terms_of_line()
        if words is not None:
            means = self.state.means
            numbers = [fill_value(F.col(c), m) for c, m in means.items()]
            counted = dataset.select(schema.KEY, F.array(*numbers).alias("numbers"), words.alias("w"))
            places = F.array(*[F.lit(i) for i in range(len(means))])
            return counted.select(
                schema.KEY,
                F.concat(places, F.transform("w.terms", lambda i: i + F.lit(len(means)))).alias("positions"),
                F.concat("numbers", "w.counts").alias("values"),
            )
        cells = F.sort_array(F.collect_list(F.struct("position", "value")))
        packed = self.state.sparse_rows(dataset).groupBy(schema.KEY).agg(cells.alias("cells"))
        return packed.select(
            schema.KEY, F.col("cells.position").alias("positions"), F.col("cells.value").alias("values")
        )

    def save_parts(self, path: str) -> None:
        self.state.save(os.path.join(path, "features"))

    @staticmethod
    def load_parts(spark, path: str, metadata: dict) -> FeatureRowsModel:
        return FeatureRowsModel(FeatureState.load(spark, os.path.join(path, "features")))


class FeatureRows(Estimator):
    """Fits ``FeatureRowsModel`` to training lines."""

    def _fit(self, dataset: DataFrame) -> FeatureRowsModel:
        return FeatureRowsModel(fit_features(dataset))


def feature_columns(lines: DataFrame) -> DataFrame:
    """The key and the columns that features come from, without labels and district."""
    return lines.select(schema.KEY, *schema.NUMERIC_COLUMNS, *schema.TEXT_COLUMNS)


def feature_pipeline() -> Pipeline:
    """Numbers with missing ones as the mean, then word counts, as one pipeline."""
    return Pipeline(stages=[TableFunction(feature_columns), FeatureRows()])
