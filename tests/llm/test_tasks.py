import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, rpad

from tieout.llm import tasks


def test_map_arrow_batches_limits_batch_size_and_preserves_row_count(spark):
    texts = spark.range(0, 120, numPartitions=1).select(
        rpad(col("id").cast("string"), 100_000, "x").alias("text")
    )

    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    batches = tasks.map_arrow_batches(
        texts, measure_batches, "rows long, size long"
    ).collect()
    assert (
        sum(batch.rows for batch in batches) == 120
        and max(batch.size for batch in batches) <= tasks.SLICE_BYTES
    )


def test_text_udf_slices_batches_without_overriding_session_batch_size(spark, settings):
    settings({tasks.BATCH_BYTES_CONFIG_KEY: "64m"})
    text = rpad(col("id").cast("string"), 100_000, "x")

    def count_slice_bytes(left, right):
        return pa.repeat(
            pc.sum(pc.add(pc.binary_length(left), pc.binary_length(right))), len(left)
        )

    sizes = (
        spark.range(0, 60, numPartitions=1)
        .select(tasks.apply_text_udf(count_slice_bytes, "long", text, text))
        .collect()
    )
    assert [row[0] for row in sizes] == [4_000_000] * 60
    assert spark.conf.get(tasks.BATCH_BYTES_CONFIG_KEY) == "64m"
