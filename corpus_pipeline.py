"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py LOCATION OUTPUT

Every stage takes the session, the previous stage's output, and the location of the tables.
All but the last preserve the input columns, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from fieldops.llm import decontamination, packing, quality, queries, simhash, substrings
from fieldops.session import build_session
from fieldops.sources.scratch import materialize, release
from fieldops.sources.tables import Tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality_score(
        docs, queries.fit_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Null, empty and blank texts form one group, as do duplicate rows.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each long repeated passage from all but the first document that contains it.

    A modified document gets an updated ``n_chars``, and is dropped if only whitespace remains.
    All other rows are unchanged, including those with null text.
    """
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    is_modified = col("removed_chars") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, length).otherwise(columns["n_chars"])
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null text never matches."""
    return decontamination.drop_contaminated(
        docs, Tables(spark, sf_dir).read("benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position and token ids."""
    return packing.pack_documents(docs).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "location", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    pieces_df = run(build_session("corpus-pipeline"), args.location)
    packing.assemble_sequences(pieces_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
