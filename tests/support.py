"""Test helpers for comparing query results and inspecting Spark execution."""

import csv
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from slidetally.statements import get_query_sql, with_shared_ctes


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(df: DataFrame) -> list[tuple]:
    return as_tuples(df.toArrow())


def row_multiset(df: DataFrame) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(rows(df))


def run_duckdb_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).to_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def query_with_shared_ctes(folder: str, select_sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference shared CTEs such as ``backlog`` or ``attempts``."""
    return as_tuples(run_duckdb_sql(folder, with_shared_ctes(select_sql)))


def assert_matches_sql(
    df: DataFrame, query, folder: str, has_means: bool = False
) -> None:
    """Assert that ``df`` has the same columns and rows as the reference SQL for ``query``.

    Set ``has_means`` to compare floats with a tolerance, since the last digits of a
    floating-point mean depend on summation order.
    """
    expected = run_duckdb_sql(folder, get_query_sql(query))
    assert df.columns == expected.column_names
    if has_means:
        assert sorted(rows(df)) == [
            tuple(map(_approx_if_float, row)) for row in sorted(as_tuples(expected))
        ]
    else:
        assert row_multiset(df) == Counter(as_tuples(expected))


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def read_csv_rows(path) -> list[list[str]]:
    """Read a CSV file with Python's ``csv`` module and return the rows after the header."""
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))[1:]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark: SparkSession, action: Callable) -> list:
    """Run ``action`` and return the metrics for each Spark stage started during the call."""
    sc = spark.sparkContext._jsc.sc()

    def get_stages_by_id() -> dict:
        sc.listenerBus().waitUntilEmpty(60_000)
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        jvm_stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        stages = [jvm_stages.apply(i) for i in range(jvm_stages.size())]
        return {stage.stageId(): stage for stage in stages}

    last_stage_id = max(get_stages_by_id(), default=-1)
    action()
    return [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id > last_stage_id
    ]


def count_scanned_rows(spark: SparkSession, action: Callable) -> int:
    """Return the number of rows Spark reads from files while ``action`` runs."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
