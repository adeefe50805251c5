"""Helpers for comparing Spark results with their DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from casetide.plans import definitions

DEFINITIONS = definitions.load_all()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def expected(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, DEFINITIONS[query_name])


def get_expected_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    return expected(data_dir, query_name).to_pandas()


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floating-point values may differ by ``tolerance``."""
    actual, reference = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, reference)
    )
    assert (actual.schema.names, actual.schema.types) == (
        reference.schema.names,
        reference.schema.types,
    )
    assert actual.num_rows == reference.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(reference[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name],
                reference[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(reference[name]):
            row_pairs = zip(actual.to_pylist(), reference.to_pylist(), strict=True)
            actual_row, reference_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, wanted {reference_row}"
            )
