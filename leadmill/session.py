"""Spark session setup, shared scratch storage, and helpers for materializing intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.errors import OutputError

SMALL_TABLE_ROWS = 50_000
CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults; ``settings`` override them."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("leadmill").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, fall back to a temporary directory, but only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise OutputError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="leadmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def freeze(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared directory and read it back.

    Like :func:`freeze`, this survives executor loss. It also allows column pruning and provides size statistics.
    """
    path = make_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def localize_or_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is usually small, such as a file listing, for reuse.

    Up to ``SMALL_TABLE_ROWS`` rows become a local relation. A larger DataFrame is checkpointed instead and
    stays distributed.
    """
    # Arrow cannot represent a null struct whose fields are non-nullable.
    schema = rows.schema.toNullable()
    head = rows.to(schema).limit(SMALL_TABLE_ROWS + 1).toArrow()
    return (
        freeze(rows)
        if head.num_rows > SMALL_TABLE_ROWS
        else rows.sparkSession.createDataFrame(head, schema)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a result of :func:`localize_or_checkpoint` if it is a local relation.

    A larger result uses a shuffle join, where adaptive query execution handles skewed keys.
    """
    return df.hint("broadcast") if df.isLocal() else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_df_in_batches(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows in batches of ``SMALL_TABLE_ROWS`` to limit driver memory use."""
    batches = batched(rows, SMALL_TABLE_ROWS)
    first_batch = next(batches, ())
    if len(first_batch) < SMALL_TABLE_ROWS:
        return create_local_df(spark, first_batch, schema)
    path = make_scratch_path(spark, "pages")
    for batch in chain([first_batch], batches):
        create_local_df(spark, batch, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Submit independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
