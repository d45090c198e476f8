"""Feature preprocessing, fitted on labeled warehouse leads and applied to uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from leadmill.models.preparation import Preprocessor
from leadmill.models.training import split_leads
from leadmill.operators import encoding
from leadmill.operators.shaping import filter_labeled
from leadmill.session import make_scratch_path
from leadmill.sources.tables import read_table


def _read_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return filter_labeled(read_table(spark, folder, "leads"))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values in the uploads with the training means."""
    means = encoding.column_means(_read_training_rows(spark, folder), NUMERIC_FEATURES)
    return encoding.impute_numeric(
        read_table(spark, folder, "upload_leads").select("row_id", *NUMERIC_FEATURES),
        means,
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing categorical values in the uploads with the training modes."""
    modes = encoding.column_modes(
        _read_training_rows(spark, folder), CATEGORICAL_COLUMNS
    )
    return encoding.impute_categorical(
        read_table(spark, folder, "upload_leads").select(
            "row_id", *CATEGORICAL_COLUMNS
        ),
        modes,
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each uploaded category's one-hot index in the sorted training vocabulary."""
    encoder = encoding.SlotEncoder(
        encoding.fit_slot_layout(
            _read_training_rows(spark, folder), [], CATEGORICAL_COLUMNS
        )
    )
    return encoder.hot_indexes(
        read_table(spark, folder, "upload_leads"), CATEGORICAL_COLUMNS, ["row_id"]
    )


def feature_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the preprocessor, then return its feature vector layout with imputation values."""
    path = make_scratch_path(spark, "preparation")
    Preprocessor.fit(_read_training_rows(spark, folder)).save(path)
    return Preprocessor.load(spark, path).layout


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of each uploaded lead's feature vector."""
    encoder = Preprocessor.fit(_read_training_rows(spark, folder)).encoder
    return encoder.nonzero_slots(read_table(spark, folder, "upload_leads"), ["row_id"])


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded categories absent from the training data, which the encoder would silently ignore."""
    uploads_df = read_table(spark, folder, "upload_leads")
    unseen_df = encoding.find_unseen_values(
        _read_training_rows(spark, folder), uploads_df, STRING_FEATURES, "upload_id"
    )
    return unseen_df.withColumnRenamed("batch_count", "upload_count")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labeled lead's split assignment, 'train' or 'test'."""
    return split_leads(read_table(spark, folder, "leads")).rows.select(
        "lead_number", "file_id", LABEL_COLUMN, "side"
    )
