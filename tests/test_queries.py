"""Compare every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

import importlib
import math
import pkgutil
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from leadmill import queries
from leadmill.queries import drift, drift_sql
from tests.comparing import assert_same_rows, run_sql

NON_NULLABLE_COLUMNS = {
    "file_id",
    "row_id",
    "upload_id",
    "model_name",
    "run_id",
    "experiment",
    "metric",
    "logged_at",
}


def list_queries_with_sql() -> list:
    """Return a test case for each query whose uppercased name is a constant in its companion SQL module."""
    cases = []
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            sql_by_name = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if (
                    getattr(query, "__module__", None) == module.name
                    and name.upper() in sql_by_name
                ):
                    cases.append(
                        pytest.param(query, sql_by_name[name.upper()], id=name)
                    )
    return [case for case in cases if not case.id.startswith("_")]


def inject_dirty_data(
    table: pa.Table, rng: np.random.Generator, with_copies: bool
) -> pa.Table:
    """Inject random nulls and infinities, and optionally duplicate one row to make up a third of the table."""
    for index, field in enumerate(table.schema):
        if field.name not in NON_NULLABLE_COLUMNS:
            values = pc.if_else(rng.random(len(table)) < 0.1, None, table[index])
            if pa.types.is_floating(field.type):
                values = pc.if_else(rng.random(len(table)) < 0.03, -math.inf, values)
            table = table.set_column(index, field, values)
    row_indices = np.concatenate(
        [np.arange(len(table)), np.full(len(table) // 2 if with_copies else 0, 7)]
    )
    return table.take(rng.permutation(row_indices))


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Create a dirty copy of the smallest dataset with missing values, a heavily duplicated row and all-null columns."""
    output_dir = tmp_path_factory.mktemp("awkward")
    null_columns = {
        "leads": ["deal_value", "lead_profile"],
        "baseline_leads": ["pages_per_visit", "country"],
        "upload_leads": ["city"],
        "holdout_scores": [],
        "run_metrics": [],
    }
    rng = np.random.default_rng(5)
    for path in sorted((data_dir / "sf0.001").glob("*.parquet")):
        if path.stem not in null_columns:
            shutil.copyfile(path, output_dir / path.name)
            continue
        table = inject_dirty_data(
            pq.read_table(path), rng, with_copies=path.stem != "upload_leads"
        )
        for name in null_columns[path.stem]:
            table = table.set_column(
                table.schema.get_field_index(name),
                name,
                pa.nulls(len(table), table[name].type),
            )
        pq.write_table(table, output_dir / path.name)
    return str(output_dir)


def test_drift_report_matches_reference_sql_with_large_baseline(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        drift.drift_report(spark, dataset_dir),
        run_sql(drift_sql.DRIFT_REPORT, dataset_dir),
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(("query", "sql"), list_queries_with_sql())
def test_query_matches_reference_sql_on_dirty_data(spark, awkward_dir, query, sql):
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))
