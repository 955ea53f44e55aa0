"""Filter out toxic, low-quality and duplicate documents, then pack the rest into training sequences.

Each stage reads the full output of the previous stage. The filter stages preserve their input columns.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tieout import build_session
from tieout.llm import jaccard, jobs, packing, quality, toxicity
from tieout.storage.scratch import store, create_temp_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``docs`` and the labels in ``sf_dir``. Null texts are kept."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that lose too much text or are null, short or repetitive."""
    return quality.filter_by_quality(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return jaccard.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and sequence position. Null texts are treated as empty."""
    chunks_df = jobs.chunk_documents(docs).withColumn("ids_crc32", crc32("ids"))
    packed_df = packing.pack(chunks_df, jobs.CONTEXT_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", of_good_quality),
    ("ngram_jaccard_join", without_near_duplicates),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet for the next to read.

    Stage outputs are written to ``output_dir``, a new directory. If it is omitted, they go to a temporary
    directory that lasts for the lifetime of the application.
    """
    output_dir = output_dir or create_temp_folder(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' tables")
    arguments = parser.parse_args()
    packing.packing_summary(
        run(build_session(), arguments.corpus, arguments.output)
    ).show()
