"""Queries that run the corpus operators on a location's full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, octet_length, size

from fieldops.llm import (
    decontamination,
    language,
    packing,
    quality,
    simhash,
    substrings,
    token_counts,
    warc,
)
from fieldops.llm.columns import is_for_training, is_held_out
from fieldops.sources.scratch import create_scratch_folder
from fieldops.sources.tables import Tables


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's pre-token count, token count and token log-probability."""
    return token_counts.count_tokens(_read_texts(spark, location)).drop("text")


def packed_layout(spark: SparkSession, location: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = packing.split_into_pieces(_read_texts(spark, location))
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.assign_pieces_to_sequences(checksummed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def deduplicated_texts(spark: SparkSession, location: str) -> DataFrame:
    """Remove long passages that appear in earlier documents, and report what was removed."""
    return substrings.remove_repeated_passages(_read_texts(spark, location))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = Tables(spark, location).read("documents")
    model = language.train_language_model(documents.filter(is_for_training()))
    return language.identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(_read_texts(spark, location))


def archived_pages(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in ``output``, then read back each record's metadata."""
    pages = Tables(spark, location).read("pages")
    records = warc.read_archives(
        warc.write_archives(pages, output or create_scratch_folder(spark))
    )
    with_sizes = records.withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    )
    return warc.resolve_revisits(
        with_sizes.drop("payload", "url"), ["payload_bytes"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    benchmark = Tables(spark, location).read("benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, location), benchmark
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    return quality.score_quality(
        _read_texts(spark, location), fit_quality_model(spark, location)
    ).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def fit_quality_model(spark: SparkSession, location: str) -> quality.QualityModel:
    """Train the quality classifier on the location's labelled documents, excluding held-out ones."""
    labels = Tables(spark, location).read("labels").filter(is_for_training())
    return quality.train_quality_model(_read_texts(spark, location), labels)


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    return Tables(spark, location).read("documents").select("doc_id", "text")
