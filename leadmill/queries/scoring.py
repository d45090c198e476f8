"""Lead scores, tiers and explanations from the latest published model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import LABEL_COLUMN
from leadmill.functions.sql import round_score
from leadmill.models import versions
from leadmill.models.attribution import Attributions, linear_attributions
from leadmill.models.linear import LinearModel
from leadmill.operators import tiers
from leadmill.operators.metrics import evaluate
from leadmill.operators.shaping import filter_labeled
from leadmill.plans.scoring import score_leads
from leadmill.session import make_scratch_path
from leadmill.sources.tables import read_table

REASONS_PER_LEAD = 3
CALL_LIST_LENGTH = 20


def _read_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "model_versions"), read_table(
        spark, folder, "model_terms"
    )


def load_latest_model(spark: SparkSession, folder: str) -> LinearModel:
    """Load the latest published model from the model tables in ``folder``."""
    _, model = versions.get_latest_version(*_read_model_tables(spark, folder))
    return model


def _score_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return load_latest_model(spark, folder).score(read_table(spark, folder, table))


def _explain_uploads(spark: SparkSession, folder: str) -> Attributions:
    uploads_df = read_table(spark, folder, "upload_leads")
    baseline_df = read_table(spark, folder, "baseline_leads")
    return linear_attributions(
        load_latest_model(spark, folder), uploads_df, baseline_df, ["row_id"]
    )


def score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Predict conversion for every uploaded lead, and return the stored display columns."""
    uploads_df = read_table(spark, folder, "upload_leads")
    return score_leads(
        spark,
        uploads_df,
        load_latest_model(spark, folder),
        make_scratch_path(spark, "scores"),
    )


def score_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each uploaded lead's log-odds and conversion probability."""
    version_id, model = versions.get_latest_version(*_read_model_tables(spark, folder))
    scored_df = model.score(read_table(spark, folder, "upload_leads"))
    return scored_df.selectExpr(
        "row_id", "lead_number", f"{version_id}L AS version_id", "margin", "probability"
    )


def score_tiers(
    spark: SparkSession,
    folder: str,
    high: float = tiers.HIGH_THRESHOLD,
    medium: float = tiers.MEDIUM_THRESHOLD,
) -> DataFrame:
    """Assign each uploaded lead to the High, Medium or Low tier."""
    tiered_df = tiers.with_tier(
        _score_table(spark, folder, "upload_leads"), high, medium
    )
    return tiered_df.select("row_id", "upload_id", "lead_number", "prospect_id", "tier")


def top_leads_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Build a call list of the 20 highest-scoring uploaded leads per city."""
    ranked_df = tiers.build_call_list(
        _score_table(spark, folder, "upload_leads"), "city", CALL_LIST_LENGTH, "row_id"
    )
    return ranked_df.select("row_id", "city", "city_rank", "lead_number", "probability")


def explain_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by attribution magnitude across the uploads, relative to the baseline."""
    return _explain_uploads(spark, folder).feature_ranking()


def explain_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three features by attribution magnitude for each uploaded lead."""
    return _explain_uploads(spark, folder).reasons(REASONS_PER_LEAD)


def prospect_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prospect's highest-scoring warehouse lead and its tier."""
    return tiers.with_tier(
        tiers.best_lead_per_prospect(_score_table(spark, folder, "leads")),
        column="best_probability",
    )


def tier_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and predicted conversion rates per tier on the labeled warehouse leads."""
    return tiers.conversion_by_tier(
        tiers.with_tier(filter_labeled(_score_table(spark, folder, "leads")))
    )


def model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest all model versions on the labeled warehouse leads to check whether the latest performs best."""
    return versions.backtest(
        read_table(spark, folder, "leads"), *_read_model_tables(spark, folder)
    )


def performance_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's positive prediction rate and evaluation metrics per batch."""
    scored_df = _score_table(spark, folder, "leads").selectExpr(
        "file_id",
        f"{LABEL_COLUMN} AS label",
        "prediction",
        f"{round_score('probability')} AS probability",
    )
    return evaluate(scored_df, ["file_id"]).selectExpr(
        "file_id",
        "row_count",
        "predicted_count / row_count AS predicted_share",
        "valid_rows AS labeled_count",
        "accuracy",
        "IF(valid_rows > 0, f1_score, NULL) AS f1_score",
        "auc",
    )
