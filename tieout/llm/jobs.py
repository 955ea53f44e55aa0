"""Jobs that run each operator on a full corpus table with production settings.

The jobs return compact manifests, with digests in place of payloads, for auditing and comparing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from tieout.functions.text import null_to_empty
from tieout.llm import (
    jaccard,
    licenses,
    packing,
    quality,
    sentence_pieces,
    sharding,
    tokens,
    urls,
    warc,
)
from tieout.llm.fragments import resolve_tokenizer_path
from tieout.llm.license_templates import BASE_TEMPLATES
from tieout.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tieout.storage.scratch import materialise, create_temp_folder

CONTEXT_TOKENS = 1024
EOS_TOKEN_ID = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 16
LABEL_FOLDS = 5

SITE_RULES = (
    urls.site_rule(urls.ALLOW, "com", "/"),
    urls.site_rule(urls.BLOCK, "example.com", "/en/"),
    urls.site_rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.site_rule(urls.BLOCK, "net", "/es/"),
    urls.site_rule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def chunk_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into chunks that fit the model's context window."""
    vocab_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    return tokens.tokenize_and_chunk(
        documents, vocab_path, max_length=CONTEXT_TOKENS, end_id=EOS_TOKEN_ID
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out for evaluation. Null ids have no label and return false."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS
    return coalesce(fold == 0, lit(False))


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``documents``, excluding the corpus's held-out labels."""
    return ToxicityModel.train(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document chunk in the packed training sequences."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with match positions for the three most common names."""
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_TEMPLATES))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``. Without one, allow it unless a blocklist ``pattern`` matches."""
    rules = [
        *SITE_RULES,
        *(urls.UrlRule(pattern, pattern) for pattern in urls.BLOCKLIST_PATTERNS),
    ]
    classified_df = urls.classify_urls(
        read_table(spark, data_dir, "pages"), urls.create_rules_df(spark, rules)
    )
    rule = col("rule")
    is_site_rule = rule.isin([site.rule for site in SITE_RULES])
    return classified_df.withColumns(
        {"rule": when(is_site_rule, rule), "pattern": when(~is_site_rule, rule)}
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return a per-page manifest."""
    pages = read_table(spark, data_dir, "pages")
    output = output or f"{create_temp_folder(spark, 'archives')}/pages"
    warc.write_warc(pages, output)
    manifest_columns = {
        "page_id": col("page_id").cast(pages.schema["page_id"].dataType),
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records = warc.read_warc(spark, output).withColumns(manifest_columns)
    records = materialise(
        records.select(*manifest_columns, "record_type", "declared_digest", "problem"),
        "archived-pages",
    )
    return warc.resolve_revisits(records, *manifest_columns).select(
        "page_id",
        *[
            coalesce(name, f"original.{name}").alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned if one more shard were added."""
    content = null_to_empty("text").cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned_df = sharding.assign_shards(
        materialise(metadata_df, "manifest"), NUM_SHARDS, tie_break=["text_crc32"]
    )
    return assigned_df.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard.similarity_classes(read_table(spark, data_dir, "documents"))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return sentence_pieces.round_trip(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(documents, data_dir).score("text")
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and whether it passes the filter."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )
