"""Column encoding options for large Parquet files."""

from pyspark.sql import DataFrame

_PLAIN_ENCODED_TYPES = ("bigint", "timestamp_ntz")


def plain_encoding_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options that disable dictionary encoding for bigint and timestamp_ntz columns.

    IDs, counts and timestamps have high cardinality, so building their dictionaries takes much of the write time.
    """
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype in _PLAIN_ENCODED_TYPES
    }
