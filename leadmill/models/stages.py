"""Cleaning and feature preprocessing as ``pyspark.ml`` pipeline stages.

Use these to run any MLlib estimator or cross-validator with the same preprocessing as the
built-in models. Fitted stages are saved and loaded with their ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession

from leadmill.models.preparation import (
    Preprocessor,
    load_cleaning_config,
    save_cleaning_config,
)
from leadmill.operators.cleaning import CleaningConfig, clean_full, fit_cleaning_config
from leadmill.operators.shaping import standardize_names


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_learned(self.sparkSession, path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.load_learned(self.sparkSession, path)
        return stage


class _FittedStage(Model, MLReadable, MLWritable):
    """Base class for stages that persist their fitted state alongside MLlib's metadata."""

    def write(self) -> _StageWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        return _StageReader(cls)


class LeadCleanerModel(_FittedStage):
    """Applies all cleaning steps, using the lead sources retained during training."""

    def __init__(self, cleaning: CleaningConfig | None = None):
        super().__init__()
        self.cleaning = cleaning

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_full(dataset, self.cleaning)

    def save_learned(self, spark: SparkSession, path: str) -> None:
        save_cleaning_config(spark, self.cleaning, f"{path}/cleaning.json")

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.cleaning = load_cleaning_config(spark, f"{path}/cleaning.json")


class LeadCleaner(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which lead sources to keep."""

    def _fit(self, dataset: DataFrame) -> LeadCleanerModel:
        return LeadCleanerModel(fit_cleaning_config(standardize_names(dataset)))


class LeadVectorizerModel(_FittedStage):
    """Appends a ``features`` vector to raw leads."""

    def __init__(self, preprocessor: Preprocessor | None = None):
        super().__init__()
        self.preparation = preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.vectors(standardize_names(dataset))

    def save_learned(self, spark: SparkSession, path: str) -> None:
        self.preparation.save(path)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.preparation = Preprocessor.load(spark, path)


class LeadVectorizer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the cleaning config, imputation values and vocabularies on raw leads."""

    def _fit(self, dataset: DataFrame) -> LeadVectorizerModel:
        return LeadVectorizerModel(Preprocessor.fit(standardize_names(dataset)))
