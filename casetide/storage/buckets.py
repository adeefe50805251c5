"""Hash bucketing by country, so that queries on a few countries scan only the matching buckets."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from casetide.storage.files import Folder

DEFAULT_BUCKETS = 8
MAX_BUCKETS = 1000

_BUCKET_COUNT_FILE = "buckets.txt"


def country_bucket(
    spark: SparkSession, folder: str, num_buckets: int = DEFAULT_BUCKETS
) -> Column:
    """Return an expression for the zero-based bucket ID of each row's country, for the tables in ``folder``.

    Existing rows are never rebucketed, so ``num_buckets`` is persisted on first use and later values are ignored.
    """
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"The number of buckets must be from 1 to {MAX_BUCKETS}, not {num_buckets}"
        )
    base_dir = Folder(spark, folder)
    if not base_dir.exists(_BUCKET_COUNT_FILE):
        base_dir.write_text(_BUCKET_COUNT_FILE, str(num_buckets))
    # Shuffles use a different hash function, so a bucket's countries still spread across all shuffle partitions.
    return pmod(xxhash64("country"), lit(int(base_dir.read_text(_BUCKET_COUNT_FILE))))
