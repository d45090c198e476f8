"""Train logistic regression, random forest and gradient-boosted tree classifiers."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.columns import METADATA_COLUMNS, FEATURES, ID_COLUMNS, LABEL_COLUMN
from leadmill.functions.sql import quoted
from leadmill.models.boosting import fit_boosted_trees
from leadmill.models.forest import fit_random_forest
from leadmill.models.linear import LinearModel
from leadmill.models.preparation import Preprocessor
from leadmill.models.tree_scoring import staged_losses
from leadmill.models.trees import TreeModel
from leadmill.operators.cleaning import CleaningConfig
from leadmill.operators.metrics import evaluate
from leadmill.operators.shaping import (
    split_columns_by_type,
    require_columns,
    standardize_names,
)
from leadmill.operators.splitting import DRAW_NUMBER, SEED, Split, stratified_split
from leadmill.session import run_concurrently, freeze, create_local_df

Model = LinearModel | TreeModel

SMALLEST_CLASS = 2

# Training is iterative, so each task needs enough rows to amortize the scheduling overhead of every pass.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 1_000_000
_PREFERRED_TASKS = 64

_EXAMPLE = (f"double({LABEL_COLUMN}) AS label", "_features AS features")

NEVER_FEATURES = (*ID_COLUMNS, "notes", LABEL_COLUMN)


def can_train(class_counts: Sequence[int]) -> bool:
    """Return whether both classes have enough rows for training."""
    return min(class_counts) >= SMALLEST_CLASS


def infer_feature_columns(
    df: DataFrame, left_out: Iterable[str] = METADATA_COLUMNS
) -> list[str]:
    """Return standardized numeric and string column names, excluding ``NEVER_FEATURES`` and ``left_out``."""
    numeric, categorical = split_columns_by_type(standardize_names(df))
    return sorted({*numeric, *categorical} - {*NEVER_FEATURES, *left_out})


def split_leads(df: DataFrame, features: Sequence[str] = FEATURES) -> Split:
    """Split labeled leads into stratified train and test sets, keeping only feature, label and lineage columns."""
    df = standardize_names(df)
    require_columns(df, [*features, LABEL_COLUMN], "training")
    lineage_columns = [
        name
        for name in ("lead_number", "file_id")
        if name in df.columns and name not in features
    ]
    return stratified_split(
        df.select(*lineage_columns, *map(quoted, features), LABEL_COLUMN), frozen=True
    )


@dataclass(frozen=True)
class TrainingSet:
    """A fitted preprocessor and the materialized ``label`` and ``features`` of its ``row_count`` training rows.

    The same ``examples`` can be reused to train multiple models.
    """

    preparation: Preprocessor
    examples: DataFrame
    row_count: int

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        row_count: int,
        cleaning: CleaningConfig | None = None,
        features: Sequence[str] = FEATURES,
    ) -> TrainingSet:
        """Encode labeled raw rows into balanced partitions sized for iterative training.

        MLlib samples per partition. A split's partitioning and row order depend only on its row count and
        ``DRAW_NUMBER`` values, so a given seed produces the same model on any cluster.
        """
        preprocessor = Preprocessor.fit(df, cleaning, features)
        preferred_partitions = min(row_count // _FEWEST_ROWS_PER_TASK, _PREFERRED_TASKS)
        num_partitions = max(
            preferred_partitions, math.ceil(row_count / _MOST_ROWS_PER_TASK)
        )
        if DRAW_NUMBER in df.columns:
            df = df.repartition(num_partitions, DRAW_NUMBER).sortWithinPartitions(
                DRAW_NUMBER
            )
        else:
            df = df.repartition(num_partitions)
        return cls(
            preprocessor,
            freeze(preprocessor.vectors(df, "_features").selectExpr(*_EXAMPLE)),
            row_count,
        )

    @classmethod
    def of_split(
        cls,
        split: Split,
        cleaning: CleaningConfig | None = None,
        features: Sequence[str] = FEATURES,
    ) -> TrainingSet:
        """Build a training set from the train split only, so that no test data leaks into it."""
        return cls.of_rows(split.train, split.train_rows, cleaning, features)


def fit_logistic(
    training: TrainingSet, penalty: float = 1.0, iterations: int = 1000
) -> LinearModel:
    """Fit logistic regression, minimizing ``sum(log_loss) + penalty * ||w||^2 / 2`` without standardization."""
    preprocessor = training.preparation
    if preprocessor.encoder.features:
        # MLlib minimizes the mean loss, so the penalty is divided by the number of rows.
        lr_model = LogisticRegression(
            maxIter=iterations,
            regParam=penalty / training.row_count,
            standardization=False,
            tol=1e-4,
        ).fit(training.examples)
        intercept = lr_model.intercept
        coefficients = lr_model.coefficients.toArray().tolist()
    else:
        # MLlib rejects empty vectors. With no features, fit an intercept-only model: the log-odds of the label.
        intercept = training.examples.selectExpr(
            "ln(sum(label) / sum(1 - label))"
        ).first()[0]
        coefficients = []
    weights = F.from_json(F.lit(json.dumps(coefficients)), "array<double>")
    terms = preprocessor.layout.withColumn("weight", weights[F.col("position")])
    return LinearModel(
        intercept,
        terms,
        preprocessor.cleaning,
        preprocessor.numeric,
        preprocessor.categorical,
    )


def fit_forest(
    training: TrainingSet, trees: int = 100, depth: int = 10, seed: int = SEED
) -> TreeModel:
    """Fit a random forest on bootstrap samples, considering sqrt(n) of the n encoded features per split."""
    features = training.preparation.encoder.features
    ensemble = fit_random_forest(
        training.examples, training.row_count, features, trees, depth, seed
    )
    return TreeModel(training.preparation, ensemble)


def fit_boosted(
    training: TrainingSet,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    seed: int = SEED,
) -> TreeModel:
    """Fit gradient-boosted trees with log loss."""
    features = training.preparation.encoder.features
    ensemble = fit_boosted_trees(
        training.examples,
        training.row_count,
        features,
        trees,
        depth,
        learning_rate,
        seed,
    )
    return TreeModel(training.preparation, ensemble)


# Candidate models in order of preference: ties go to the earlier entry.
CANDIDATES: dict[str, Callable[[TrainingSet], Model]] = {
    "logistic": fit_logistic,
    "forest": fit_forest,
    "boosted": fit_boosted,
}


def evaluate_model(model: Model, df: DataFrame) -> dict[str, float | None]:
    """Compute a model's ``accuracy``, ``f1_score`` and ``auc`` on labeled raw leads."""
    scored_df = model.score(df).selectExpr(
        f"{LABEL_COLUMN} AS label", "prediction", "probability"
    )
    return (
        evaluate(scored_df).select("accuracy", "f1_score", "auc").collect()[0].asDict()
    )


def loss_curve(boosted: TreeModel, split: Split) -> DataFrame:
    """Compute the mean train and test log loss after each boosting round, in one pass per dataset."""
    spark = split.rows.sparkSession
    datasets = [
        boosted.vectors(df, "_features").selectExpr(*_EXAMPLE)
        for df in (split.train, split.test)
    ]
    train, test = run_concurrently(
        spark, *[partial(staged_losses, boosted.shared_trees, df) for df in datasets]
    )
    points = [(index + 1, train[index], test[index]) for index in range(len(train))]
    return create_local_df(
        spark, points, "boost_round int, train_loss double, test_loss double"
    )
