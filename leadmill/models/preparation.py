"""Preprocessing that converts raw leads to feature vectors, fitted once and saved for reuse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from leadmill.columns import FEATURES
from leadmill.errors import SourceError
from leadmill.operators.cleaning import CleaningConfig, fit_cleaning_config
from leadmill.operators.encoding import SlotEncoder, fit_slot_layout
from leadmill.operators.shaping import split_columns_by_type, require_columns
from leadmill.sources.outputs import write_parquet
from leadmill.sources.storage import StoragePath

_LAYOUT_SCHEMA = "position int, feature string, category string, fill_value double"


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read the JSON metadata that marks a saved artifact as complete. Raise ``SourceError`` if it is missing."""
    metadata = StoragePath(spark, path).read_json()
    if metadata is None:
        raise SourceError(f"Nothing complete is saved here: {path} is missing")
    return metadata


def save_cleaning_config(
    spark: SparkSession, cleaning: CleaningConfig, path: str
) -> None:
    """Save a fitted cleaning config as a single JSON file."""
    StoragePath(spark, path).write_json(asdict(cleaning))


def load_cleaning_config(spark: SparkSession, path: str) -> CleaningConfig:
    """Load a cleaning config written by :func:`save_cleaning_config`."""
    return CleaningConfig(**read_metadata(spark, path))


@dataclass(frozen=True)
class Preprocessor:
    """A cleaning config and the feature vector layout fitted on the cleaned training data."""

    cleaning: CleaningConfig
    layout: DataFrame
    numeric: Sequence[str]
    categorical: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cleaning: CleaningConfig | None = None,
        features: Sequence[str] = FEATURES,
    ) -> Preprocessor:
        """Fit on raw training data. If ``cleaning`` is omitted, also fit a full cleaning config.

        Features are classified as numeric or categorical by their data type after cleaning.
        """
        require_columns(df, features, "training")
        cleaning = cleaning or fit_cleaning_config(df)
        cleaned_df = cleaning.apply(df)
        numeric, categorical = split_columns_by_type(cleaned_df, features)
        return cls(
            cleaning,
            fit_slot_layout(cleaned_df, numeric, categorical),
            numeric,
            categorical,
        )

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @cached_property
    def encoder(self) -> SlotEncoder:
        """An encoder for raw rows that applies cleaning inline, without modifying the input columns."""
        return SlotEncoder(
            self.layout,
            {name: self.cleaning.expression(name) for name in self.features},
        )

    def vectors(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Append the feature vector to raw rows; see :meth:`SlotEncoder.vectors`."""
        require_columns(df, self.features, "the model")
        return self.encoder.vectors(df, output_col)

    def entries(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the feature vector entries for raw rows; see :meth:`SlotEncoder.entries`."""
        require_columns(df, self.features, "the model")
        return self.encoder.entries(df)

    def save(self, path: str) -> None:
        write_parquet(self.layout, f"{path}/layout")
        metadata = {
            "cleaning": asdict(self.cleaning),
            "numeric": self.numeric,
            "categorical": self.categorical,
        }
        StoragePath(self.layout.sparkSession, f"{path}/preparation.json").write_json(
            metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        metadata = read_metadata(spark, f"{path}/preparation.json")
        layout = spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout")
        return cls(
            CleaningConfig(**metadata["cleaning"]),
            layout,
            metadata["numeric"],
            metadata["categorical"],
        )
