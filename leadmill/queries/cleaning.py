"""Cleaned views of the leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import (
    ACTIVITY_COLUMNS,
    FEATURES,
    FLAG_COLUMNS,
    FORM_ANSWER_COLUMNS,
    INDEX_COLUMNS,
    LABEL_COLUMN,
    SOURCE_COLUMN,
)
from leadmill.models.preparation import load_cleaning_config, save_cleaning_config
from leadmill.operators import cleaning, shaping
from leadmill.plans.exports import export_cleaned
from leadmill.session import make_scratch_path
from leadmill.sources.tables import read_table


def _lead_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "leads").selectExpr(
        "lead_number", "file_id", *columns
    )


def encode_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each lead's Yes/No flags as 1 and 0."""
    return cleaning.encode_flags(_lead_columns(spark, folder, *FLAG_COLUMNS))


def decode_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each lead's two ordinal grades to scores, and flag leads with an unparseable grade."""
    return cleaning.decode_grades(_lead_columns(spark, folder, *INDEX_COLUMNS))


def recode_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Recode each lead's activities, merging rare categories into broader ones."""
    return cleaning.recode_categories(_lead_columns(spark, folder, *ACTIVITY_COLUMNS))


def recode_form_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Recode each lead's form answers, replacing placeholders and merging variants."""
    return cleaning.recode_categories(
        _lead_columns(spark, folder, *FORM_ANSWER_COLUMNS)
    )


def top_lead_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most frequent lead sources after recoding."""
    return cleaning.top_sources(read_table(spark, folder, "leads")).toDF(
        "source_rank", SOURCE_COLUMN, "lead_count"
    )


def group_lead_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lead's raw and recoded source, grouping all but the top eight into Other."""
    sources = _lead_columns(
        spark, folder, f"{SOURCE_COLUMN} AS raw_source", SOURCE_COLUMN
    )
    return cleaning.fit_cleaning_config(sources).apply(sources)


def clean_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full cleaning pipeline on the warehouse, and return the written table."""
    return export_cleaned(
        spark, read_table(spark, folder, "leads"), make_scratch_path(spark, "cleaned")
    )


def clean_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Apply basic cleaning to the warehouse: keep labeled rows, drop identifiers and encode flags."""
    return shaping.nullify_non_finite(
        cleaning.clean_basic(read_table(spark, folder, "leads"))
    )


def clean_uploads_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the uploads using a saved config with the top lead sources fitted on the warehouse."""
    config_path = f"{make_scratch_path(spark, 'cleaning')}/cleaning.json"
    save_cleaning_config(
        spark,
        cleaning.fit_cleaning_config(read_table(spark, folder, "leads")),
        config_path,
    )
    cleaned = cleaning.clean_full(
        read_table(spark, folder, "upload_leads"),
        load_cleaning_config(spark, config_path),
    )
    return cleaned.selectExpr("row_id", *FEATURES)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how the cleaning pipeline changes each string column of the warehouse."""
    leads = read_table(spark, folder, "leads")
    return cleaning.audit_cleaning(leads, cleaning.fit_cleaning_config(leads))


def conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion rate for each cleaned lead source."""
    leads = read_table(spark, folder, "leads").select(SOURCE_COLUMN, LABEL_COLUMN)
    return (
        shaping.filter_labeled(cleaning.fit_cleaning_config(leads).apply(leads))
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.expr("count(*) AS lead_count"),
            F.expr(f"count_if({LABEL_COLUMN} = 1) AS converted_count"),
            F.expr(f"avg({LABEL_COLUMN}) AS conversion_rate"),
        )
    )
