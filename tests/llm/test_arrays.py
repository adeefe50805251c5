import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from casetide.llm.arrays import BATCH_BYTES, limit_arrow_batch_size


def test_limits_arrow_batch_size_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_bytes": [sum(len(text.as_py()) for text in batch["text"])]}
            )

    text_bytes = BATCH_BYTES // 3
    texts = spark.range(12, numPartitions=1).select(
        repeat(lit("x"), text_bytes).alias("text")
    )
    with limit_arrow_batch_size(spark):
        batch_sizes = [
            n_bytes
            for (n_bytes,) in texts.mapInArrow(
                measure_batch_sizes, "n_bytes bigint"
            ).collect()
        ]
    assert sum(batch_sizes) == 12 * text_bytes
    assert max(batch_sizes) <= BATCH_BYTES + text_bytes
