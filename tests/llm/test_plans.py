"""Check that operators documented as using only built-in Spark functions run no Python on the executors."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from casetide.llm import queries


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.quality_votes, queries.benchmark_overlap]
)
def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, small_data, monkeypatch, query
):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    captured_dfs.append(query(spark, small_data))
    assert len(captured_dfs) > 1
    for df in captured_dfs:
        assert not re.search(
            "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
            df._jdf.queryExecution().simpleString(),
        )
