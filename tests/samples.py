"""Test helpers for building synthetic leads, files and archive listings."""

from __future__ import annotations

import csv
import math
import random
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadmill.columns import (
    BATCH_TYPES,
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    INDEX_COLUMNS,
    LEAD_COLUMNS,
    UPLOAD_TYPES,
)
from leadmill.functions.sql import build_ddl_schema
from leadmill.session import create_local_df

LEAD_SOURCES = (
    "Google",
    "google",
    "Live Chat",
    "My BLOG",
    "Fair",
    "Radio",
    "Press",
    "Mail",
    "Ad",
    "Tip",
    "",
    None,
)


def make_leads(
    count: int, file_id: int = 1, shifted: bool = False, **overrides: object
) -> list[dict]:
    """Generate leads, including nulls and NaNs, whose conversion depends on time on site, source and the search flag.

    Set ``shifted`` to simulate data drift by changing the distribution of most columns.
    """
    rng = random.Random(file_id)
    leads = []
    for index in range(count):
        lead = {
            flag: "Yes" if rng.random() < (0.75 if shifted else 0.25) else "No"
            for flag in FLAG_COLUMNS
        }
        lead |= {
            name: rng.choice(["01.High", "02.Medium", "03.Low", "High", None])
            for name in INDEX_COLUMNS
        }
        lead |= {
            name: rng.choice(["a", "b", "Select", None] + ["c"] * (8 if shifted else 1))
            for name in CATEGORICAL_COLUMNS
        }
        seconds_on_site = rng.uniform(0, 1000)
        lead |= {
            "lead_number": file_id * 100_000 + index,
            "prospect_id": f"p{rng.randrange(count)}",
            "lead_source": rng.choice(LEAD_SOURCES),
            "total_visits": rng.choice([None, *range(12)]),
            "time_on_site": seconds_on_site + (600 if shifted else 0),
            "pages_per_visit": rng.choice([math.nan, 1.5, 2.0, 2.5, 3.0, 4.0, 6.0]),
            "deal_value": rng.choice([None, None, round(rng.gauss(1500, 400), 2)]),
            "contact_attempts": rng.randrange(5),
            "notes": None,
            "file_id": file_id,
        }
        logit = (
            (seconds_on_site - 650) / 140
            + (lead["lead_source"] == "Fair")
            + (lead["search"] == "Yes")
        )
        leads.append(
            lead
            | {"converted": int(rng.random() < 1 / (1 + math.exp(-logit)))}
            | overrides
        )
    return leads


def make_leads_df(
    spark: SparkSession, leads: list[dict], column_types: dict[str, str] = BATCH_TYPES
) -> DataFrame:
    return create_local_df(
        spark,
        [[lead.get(name) for name in column_types] for lead in leads],
        build_ddl_schema(column_types),
    )


def make_uploads_df(spark: SparkSession, leads: list[dict]) -> DataFrame:
    upload_rows = [
        lead | {"row_id": lead["lead_number"], "upload_id": lead["file_id"]}
        for lead in leads
    ]
    return make_leads_df(spark, upload_rows, UPLOAD_TYPES)


def make_listing_df(
    spark: SparkSession, *files: tuple[int, int, str, int]
) -> DataFrame:
    """Build an archive listing from (file ID, day in March 2025, file name, modification hour) tuples."""
    rows = [
        (
            file_id,
            f"processed/2025-03-{day:02d}/{name}",
            date(2025, 3, day),
            datetime(2025, 3, day, hour),
        )
        for file_id, day, name, hour in files
    ]
    return create_local_df(
        spark,
        rows,
        "file_id bigint, object_key string, run_date date, modified_at timestamp_ntz",
    )


def write_text(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def write_lead_csv(path: Path, leads: list[dict]) -> None:
    """Write leads to a CSV file with raw header names, such as ``Lead Source``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow([name.replace("_", " ").title() for name in LEAD_COLUMNS])
        writer.writerows([lead[name] for name in LEAD_COLUMNS] for lead in leads)


def make_single_column_df(
    spark: SparkSession, schema: str, *values: object
) -> DataFrame:
    """Build a single-column DataFrame with one row per value."""
    return create_local_df(spark, [(value,) for value in values], schema)


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
