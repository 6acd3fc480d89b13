"""Helpers for comparing query results with DuckDB and for writing small input tables."""

import contextlib
import importlib
import io
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.schemas import DELIVERY_LINES, ENTITIES, STOP_WORDS

SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    "delivery_lines": DELIVERY_LINES,
    "stop_words": STOP_WORDS,
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def sql_of(query: Callable) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, if defined."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def write_rows(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir``; tables that are not provided are written empty."""
    for table, schema in SCHEMAS.items():
        write_rows(data_dir / f"{table}.parquet", schema, tables.get(table, []))
    return str(data_dir)


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that rows match within a float tolerance; for Arrow tables, also compare schemas."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        left, right = (
            [(f.name, f.type) for f in table.schema] for table in (actual, expected)
        )
        assert left == right, f"{left} != {right}"
    actual, expected = rows_of(actual), rows_of(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected, strict=True):
        pairs = zip(left, right, strict=True)
        assert all(_is_close(a, b, tolerance) for a, b in pairs), f"{left} != {right}"


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle write records and bytes of its jobs."""
    stages = _collect_stages(spark, action)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def measure_io_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the number of rows its jobs read from and wrote to files."""
    stages = _collect_stages(spark, action)
    return sum(s.inputRecords() for s in stages), sum(s.outputRecords() for s in stages)


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
