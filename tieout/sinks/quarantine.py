"""Load valid records and quarantine invalid ones, so that one bad cell does not fail the whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tieout.sources.csv_files import PROBLEM


def write_with_quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Write rows with a null ``problem`` to the ``rows=valid`` partition and the rest to ``rows=quarantined``.

    Both Parquet partitions are written in a single pass. Returns all rows, read back from storage.
    """
    partition_value = when(col(PROBLEM).isNull(), "valid").otherwise("quarantined")
    df.withColumn("rows", partition_value).write.partitionBy("rows").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).drop("rows")
