"""Run a lead scoring job: ``python -m leadmill <job> ...``.

An input is a Parquet path, a CSV path (ending in .csv or prefixed with csv:, or with
csv-multiline: if quoted fields contain line breaks), table:<name> for a catalog table, or a jdbc: URL
together with the --jdbc options.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import METADATA_COLUMNS, FEATURES
from leadmill.errors import LeadmillError, SourceError
from leadmill.models import runs, training
from leadmill.models.registry import DEFAULT_TRIGGER, ModelRegistry
from leadmill.plans import archiving, drift_checks, exports, loading, own_columns
from leadmill.plans.evaluation import evaluate_and_log
from leadmill.plans.model_selection import select_and_publish
from leadmill.plans.profiling import write_profile
from leadmill.plans.refresh import load_check_retrain
from leadmill.plans.retraining import retrain_on_newest
from leadmill.plans.scoring import score_csv_files, score_leads
from leadmill.session import build_session
from leadmill.sources.database import DatabaseTable
from leadmill.sources.drift_store import DriftStore
from leadmill.sources.snapshots import SnapshotTable
from leadmill.sources.tables import Source, read_source
from leadmill.sources.warehouse import Warehouse
from leadmill.streaming.drift import DriftStream, RetrainingStream
from leadmill.streaming.refresh import DEFAULT_INTERVAL, RefreshWatcher
from leadmill.streaming.scoring import ScoringStream
from leadmill.streaming.watch import LandingWatcher

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]

# An option is required unless it has a default.
_OPTIONS = {
    "input": {"help": "the table to read"},
    "baseline": {"help": "the leads that drift is measured against"},
    "landing": {"help": "the folder where CSV files land"},
    "arrivals": {"help": "the folder where Parquet files arrive"},
    "warehouse": {"help": "the root folder of the warehouse"},
    "batches": {
        "help": "a warehouse root; or, with --listing, any table of leads with a file_id"
    },
    "listing": {"help": "a table of archived files", "default": None},
    "registry": {"help": "the root folder of the model registry"},
    "versions": {"help": "a table of published logistic models"},
    "terms": {"help": "the table of those models' weights"},
    "runs": {"help": "the folder of the tracking log"},
    "output": {
        "help": "where to write; a single table is CSV if this ends in .csv, else Parquet"
    },
    "features-output": {"help": "where to write the features"},
    "labels-output": {"help": "where to write the labels"},
    "target": {"help": "table:<name> or a jdbc: URL to append to"},
    "progress": {"help": "the folder where the stream remembers how far it got"},
    "interval": {
        "help": "keep polling this often, such as '5 minutes', instead of ending",
        "default": None,
    },
    "once": {
        "help": "take what is waiting and end",
        "action": "store_true",
        "default": False,
    },
    "file-id": {"help": "the batch", "type": int},
    "run-id": {"help": "a run in the tracking log", "type": int},
    "own-columns": {
        "help": "learn from all numeric and text columns",
        "action": "store_true",
        "default": False,
    },
    "leave-out": {"help": "columns not to learn from", "nargs": "+", "default": []},
    "run-date": {"help": "YYYY-MM-DD", "type": date.fromisoformat, "default": None},
    "triggered-by": {"help": "what started the run", "default": None},
    "experiment": {
        "help": "the experiment to log under",
        "default": runs.DEFAULT_EXPERIMENT,
    },
    "jdbc-table": {"help": "the table behind a jdbc: URL", "default": None},
    "jdbc-split-column": {
        "help": "read in parallel by this integer column instead of the first",
        "default": None,
    },
    "jdbc-properties": {
        "help": "a JSON file of connection properties",
        "type": Path,
        "default": None,
    },
}
_JDBC_OPTIONS = ("jdbc-table", "jdbc-split-column", "jdbc-properties")
_INPUT_OPTIONS = ("input", *_JDBC_OPTIONS)
_BATCH_OPTIONS = ("batches", "listing")
_STREAM_OPTIONS = ("output", "progress", "interval")

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


def _resolve_source(location: str, args: Arguments) -> Source:
    if not location.startswith("jdbc:"):
        return location
    if not args.jdbc_table:
        raise SourceError("A jdbc: URL needs --jdbc-table")
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return DatabaseTable(location, args.jdbc_table, properties, args.jdbc_split_column)


def _read_batches_and_listing(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    if args.listing:
        return read_source(spark, args.batches), read_source(spark, args.listing)
    warehouse = Warehouse(spark, args.batches)
    return warehouse.leads.read(), warehouse.archive_listing()


def _features(df: DataFrame, args: Arguments) -> list[str]:
    feature_columns = (
        training.infer_feature_columns(df) if args.own_columns else FEATURES
    )
    return [name for name in feature_columns if name not in args.leave_out]


def _get_run_metadata(args: Arguments) -> tuple[date, str]:
    return args.run_date or date.today(), args.triggered_by or loading.SCHEDULED


@_register_job("load", "landing", "warehouse", "run-date", "triggered-by")
def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Catalog, load and archive landed CSV files."""
    return loading.load_landed_files(
        args.landing, Warehouse(spark, args.warehouse), *_get_run_metadata(args)
    )


@_register_job("append", *_INPUT_OPTIONS, "target", "run-date", "triggered-by")
def _append(spark: SparkSession, args: Arguments) -> None:
    """Append leads with run metadata to a catalog or database table."""
    loading.append_to_table(
        read_source(spark, args.input),
        _resolve_source(args.target, args),
        *_get_run_metadata(args),
    )


@_register_job("check-drift", "baseline", *_BATCH_OPTIONS, "output", "run-date")
def _check_drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a run date's latest file for drift (default: all dates)."""
    inputs = (
        args.baseline,
        *_read_batches_and_listing(spark, args),
        DriftStore(spark, args.output),
    )
    return (
        drift_checks.check_date(*inputs, args.run_date)
        if args.run_date
        else drift_checks.check_all_dates(*inputs)
    )


@_register_job("check-batches", "baseline", *_INPUT_OPTIONS, "output")
def _check_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a full drift report, with distributions, for every batch of a table."""
    store = DriftStore(spark, args.output, ["file_id"])
    drift_checks.check_batches(args.baseline, _resolve_source(args.input, args), store)
    return store.verdicts()


@_register_job("batch-report", "output", "file-id")
def _batch_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the report that check-batches stored for one batch."""
    return (
        DriftStore(spark, args.output, ["file_id"])
        .reports(file_id=args.file_id)
        .orderBy("column_name", "bin")
    )


@_register_job(
    "retrain",
    *_BATCH_OPTIONS,
    "registry",
    "run-date",
    "triggered-by",
    "own-columns",
    "leave-out",
)
def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain on a run date's latest file and publish the model (default: latest date)."""
    registry = ModelRegistry(spark, args.registry)
    trigger = args.triggered_by or DEFAULT_TRIGGER
    batches_df, listing_df = _read_batches_and_listing(spark, args)
    result = retrain_on_newest(
        batches_df,
        listing_df,
        registry,
        args.run_date,
        trigger,
        _features(batches_df, args),
    )
    if result.isEmpty():
        raise SourceError("The archive has no CSV file to train on")
    return result


@_register_job(
    "refresh",
    "landing",
    "baseline",
    "warehouse",
    "registry",
    "run-date",
    "triggered-by",
)
def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load landed files, check each for drift, and retrain on those that drifted."""
    warehouse = Warehouse(spark, args.warehouse)
    registry = ModelRegistry(spark, args.registry)
    return load_check_retrain(
        args.landing, args.baseline, warehouse, registry, *_get_run_metadata(args)
    )


@_register_job(
    "watch-refresh",
    "landing",
    "baseline",
    "warehouse",
    "registry",
    "progress",
    "interval",
    "once",
)
def _watch_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run refresh for each new landed file, polling every five minutes by default."""
    watcher = RefreshWatcher(
        args.landing,
        args.baseline,
        Warehouse(spark, args.warehouse),
        ModelRegistry(spark, args.registry),
    )
    watcher.start(
        args.progress, None if args.once else args.interval or DEFAULT_INTERVAL
    ).awaitTermination()
    return watcher.history()


@_register_job("train-own-columns", *_INPUT_OPTIONS, "registry", "leave-out")
def _train_on_input_columns(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and publish a logistic model using features inferred from the input columns."""
    leads_df = read_source(spark, _resolve_source(args.input, args))
    model = own_columns.fit_own_columns(leads_df, [*METADATA_COLUMNS, *args.leave_out])
    if model is None:
        raise SourceError("The input needs at least two labeled leads of each class")
    ModelRegistry(spark, args.registry).publish(model, date.today())
    return model.terms


@_register_job(
    "select-model",
    *_INPUT_OPTIONS,
    "registry",
    "runs",
    "experiment",
    "run-date",
    "own-columns",
    "leave-out",
)
def _select_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train three types of classifier and publish the best model."""
    registry = ModelRegistry(spark, args.registry)
    run_log = runs.runs_table(spark, args.runs)
    leads_df = read_source(spark, _resolve_source(args.input, args))
    run_date = args.run_date or date.today()
    return select_and_publish(
        leads_df,
        registry,
        run_log,
        run_date,
        args.experiment,
        features=_features(leads_df, args),
    )


@_register_job("import-models", "versions", "terms", "registry")
def _import_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import logistic models from tables and publish them to the registry."""
    registry = ModelRegistry(spark, args.registry)
    registry.import_versions(
        read_source(spark, args.versions), read_source(spark, args.terms)
    )
    return registry.publications()


@_register_job("score", *_INPUT_OPTIONS, "registry", "output")
def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict conversion with the latest published model."""
    return score_leads(
        spark,
        _resolve_source(args.input, args),
        ModelRegistry(spark, args.registry).load_latest(),
        args.output,
    )


@_register_job("score-csv", "input", "registry", "output")
def _score_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a raw CSV file or directory line by line, quarantining invalid lines."""
    return score_csv_files(
        spark,
        args.input,
        ModelRegistry(spark, args.registry).load_latest(),
        args.output,
    ).files


@_register_job("score-run", *_INPUT_OPTIONS, "runs", "run-id", "output")
def _score_run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict conversion with the model from a logged run."""
    model = runs.load_run_model(runs.runs_table(spark, args.runs), args.run_id)
    return score_leads(spark, _resolve_source(args.input, args), model, args.output)


@_register_job("evaluate", *_INPUT_OPTIONS, "runs", "output", "experiment")
def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate held-out predictions, log the metrics, and write the per-class report."""
    return evaluate_and_log(
        _resolve_source(args.input, args),
        runs.runs_table(spark, args.runs),
        args.output,
        args.experiment,
    )


@_register_job("best-runs", "runs")
def _show_best_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each experiment's best run."""
    return runs.build_leaderboard(runs.runs_table(spark, args.runs).read()).filter(
        "is_best"
    )


@_register_job("drift-report", "baseline", *_INPUT_OPTIONS, "output")
def _drift_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare a table with the baseline, column by column."""
    return drift_checks.write_drift_report(
        spark, args.baseline, _resolve_source(args.input, args), args.output
    )


@_register_job("profile", *_INPUT_OPTIONS, "output")
def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a table's exploratory profile."""
    return write_profile(spark, _resolve_source(args.input, args), args.output)[
        "columns"
    ]


@_register_job("clean", *_INPUT_OPTIONS, "output")
def _clean(spark: SparkSession, args: Arguments) -> None:
    """Run the full cleaning pipeline."""
    exports.export_cleaned(spark, _resolve_source(args.input, args), args.output)


@_register_job("export-csv", *_INPUT_OPTIONS, "output")
def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Export a table as CSV."""
    exports.export_csv(spark, _resolve_source(args.input, args), args.output)


@_register_job("export-training-sets", "landing", "features-output", "labels-output")
def _export_training_sets(spark: SparkSession, args: Arguments) -> None:
    """Export matching feature and label datasets from raw CSV files."""
    exports.export_training_sets(
        spark, args.landing, args.features_output, args.labels_output
    )


@_register_job("archive", *_BATCH_OPTIONS, "output", "run-date")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Write a run date's batches to a Parquet archive (default: all batches)."""
    archiving.archive_listed_batches(
        *_read_batches_and_listing(spark, args),
        archiving.batch_archive(spark, args.output),
        args.run_date,
    )


@_register_job("merge", *_BATCH_OPTIONS, "output", "run-date")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a run date's batches into the current leads table (default: all batches)."""
    archiving.upsert_batches(
        *_read_batches_and_listing(spark, args),
        SnapshotTable(spark, args.output),
        args.run_date,
    )


@_register_job("watch", "landing", *_STREAM_OPTIONS)
def _watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest each landed CSV file exactly once."""
    LandingWatcher(spark, args.landing, args.output).start(
        args.progress, args.interval
    ).awaitTermination()


@_register_job("stream-drift", "arrivals", "baseline", *_STREAM_OPTIONS)
def _stream_drift(spark: SparkSession, args: Arguments) -> None:
    """Check each incoming batch for drift."""
    stream = DriftStream(spark, args.baseline, args.output)
    stream.start(args.arrivals, args.progress, args.interval).awaitTermination()


@_register_job(
    "stream-retrain", "arrivals", "baseline", "listing", "registry", *_STREAM_OPTIONS
)
def _stream_retrain(spark: SparkSession, args: Arguments) -> None:
    """Check each incoming batch for drift, and retrain on those that drifted."""
    if not args.listing:
        raise SourceError("This job needs --listing")
    stream = RetrainingStream(
        spark,
        args.baseline,
        args.listing,
        ModelRegistry(spark, args.registry),
        args.output,
    )
    stream.start(args.arrivals, args.progress, args.interval).awaitTermination()


@_register_job("stream-score", "arrivals", "registry", *_STREAM_OPTIONS)
def _stream_score(spark: SparkSession, args: Arguments) -> None:
    """Score each incoming upload with the latest published model."""
    stream = ScoringStream(
        spark, ModelRegistry(spark, args.registry).load_latest(), args.output
    )
    stream.start(args.arrivals, args.progress, args.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, if any, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except LeadmillError as error:
        print(f"leadmill: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(50, truncate=40)
    return 0
