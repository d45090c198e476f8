"""Train on features inferred from the input schema, using new columns and tolerating missing ones."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import METADATA_COLUMNS, LABEL_COLUMN, LEAD_COLUMNS
from leadmill.functions.csv_text import try_cast_field
from leadmill.functions.sql import quoted
from leadmill.models import training
from leadmill.models.linear import LinearModel
from leadmill.operators import parsing, shaping
from leadmill.operators.cleaning import RETRAINING_CLEANING
from leadmill.operators.splitting import class_sizes
from leadmill.session import run_concurrently, freeze, create_local_df
from leadmill.sources.csv_files import infer_column_types
from leadmill.sources.landing import read_landing
from leadmill.sources.outputs import write_parquet

_WEIGHTS_SCHEMA = "file_id bigint, position int, feature string, category string, fill_value double, weight double"


def fit_own_columns(
    df: DataFrame, left_out: Iterable[str] = METADATA_COLUMNS
) -> LinearModel | None:
    """Fit a logistic regression on all labeled rows, or return None if a class has fewer than two rows.

    Each numeric column becomes one feature and each string column is one-hot encoded; see
    :func:`leadmill.models.training.infer_feature_columns`.
    """
    df = shaping.standardize_names(df)
    shaping.require_columns(df, [LABEL_COLUMN], "training")
    features = training.infer_feature_columns(df, left_out)
    df = shaping.filter_labeled(df).select(*map(quoted, features), LABEL_COLUMN)
    class_counts = class_sizes(df)
    if not training.can_train(class_counts):
        return None
    return training.fit_logistic(
        training.TrainingSet.of_rows(
            df, sum(class_counts), RETRAINING_CLEANING, features
        )
    )


def _labeled_rows(landed_files: parsing.LandedFiles, file: Row) -> DataFrame:
    """Parse a file's labeled leads using its header, casting extra columns to double if all their values are numeric."""
    extra_columns = [name for name in file.names if name not in LEAD_COLUMNS]
    parsed = parsing.parse_lines(landed_files, dict.fromkeys(extra_columns, "string"))
    leads = shaping.filter_labeled(
        parsed.filter(F.col("file_id") == file.file_id).filter("reason IS NULL")
    )
    df = freeze(
        leads.select(*[name for name in file.names if name in LEAD_COLUMNS], "extra.*")
    )
    numeric_columns = [
        name
        for name, data_type in infer_column_types(df, extra_columns).items()
        if data_type != "string"
    ]
    return shaping.with_expressions(
        df, {name: try_cast_field(quoted(name), "double") for name in numeric_columns}
    )


def train_per_file(spark: SparkSession, landing_path: str, output: str) -> DataFrame:
    """Fit a model on each usable CSV file that has enough labels, and return the saved models' weights.

    Writes the ``model`` and its ``scores`` for the file's labeled rows to ``<output>/file_id=<id>``. Scoring uses
    the reloaded model. Positions are ordered by feature, then category; the intercept is at -1.
    """
    landed_files = read_landing(spark, landing_path)

    def train(file: Row) -> DataFrame | None:
        labeled_df = _labeled_rows(landed_files, file)
        folder = f"{output}/file_id={file.file_id}"
        if (fitted_model := fit_own_columns(labeled_df, left_out=())) is None:
            return None
        fitted_model.save(f"{folder}/model")
        model = LinearModel.load(spark, f"{folder}/model")
        write_parquet(model.score(labeled_df), f"{folder}/scores")
        position_expr = "row_number() OVER (ORDER BY feature, category) - 1"
        terms = model.terms.selectExpr(
            f"{file.file_id}L",
            position_expr,
            "feature",
            "category",
            "fill_value",
            "weight",
        )
        return create_local_df(
            spark,
            [(file.file_id, -1, "intercept", None, None, model.intercept)],
            _WEIGHTS_SCHEMA,
        ).union(terms)

    files = (
        landed_files.usable_files.filter(F.array_contains("names", LABEL_COLUMN))
        .select("file_id", "names")
        .collect()
    )
    results = run_concurrently(spark, *[partial(train, file) for file in files])
    weight_dfs = [weights for weights in results if weights is not None]
    return reduce(
        DataFrame.union, weight_dfs, create_local_df(spark, [], _WEIGHTS_SCHEMA)
    )
