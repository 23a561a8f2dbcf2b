"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the output of the previous stage, plus the corpus directory for any additional tables it needs.
All stages except the last preserve the input columns, regardless of their names. They drop rows with a null
`doc_id` and keep one row per id. Nulls in other columns, long texts and empty tables are supported.
"""

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    piece_encoding,
    quality,
    queries,
)
from feedloom.llm.corpus import configure_session, read_table
from feedloom.llm.steps import short_lived_shuffles
from feedloom.operators.frames import materialize


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts, and those classified as junk or toxic by a model trained on the labelled documents."""
    return quality.drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.CLEAN
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    configure_session(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates. Texts without words are always kept."""
    configure_session(spark)
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.find_near_duplicates(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table. Texts without words are always kept."""
    overlap_df = decontamination.find_overlap(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlap_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its `doc_id`, token `ids` and text `offsets`. Null or empty text yields no ids."""
    configure_session(spark)
    return piece_encoding.encode(docs, piece_encoding.resolve_model_path())


STAGES = [
    ("quality", keep_clean),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with short_lived_shuffles(spark):
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
