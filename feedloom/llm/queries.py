"""Queries that run each operator with its default settings on the full tables of a corpus directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url) and `embeddings` (vec_id, embedding). Long outputs are reported as digests, so that two runs
can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    merkle,
    periodic_runs,
    piece_encoding,
    pii,
    quality,
    substring_dedup,
    url_filter,
    vector_search,
)
from feedloom.llm.corpus import read_table
from feedloom.llm.pii_patterns import PATTERN_KINDS

# Ordinal grades derived from the `quality` and `toxic` labels.
JUNK, TOXIC, CLEAN = 0, 1, 2

# URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _digest(values: Column | str) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.find_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and source byte count."""
    documents = read_table(spark, data_dir, "documents")
    return piece_encoding.encode(
        documents, piece_encoding.resolve_model_path(), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1))
        .cast("long")
        .alias("n_source_bytes"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy that exact deduplication retains."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and count each document's repeated chunks."""
    return substring_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "size(spans) > 0 AS has_repeats",
        "removed_words",
        "spans",
        "text",
        "n_chunks",
        "n_repeated_chunks",
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on the labeled documents, with grades ordered junk < toxic prose < clean prose."""
    is_prose = F.col("quality") == 1
    is_toxic = F.col("toxic") == 1
    grade = (
        F.when(~is_prose, JUNK)
        .when(is_prose & is_toxic, TOXIC)
        .when(is_prose & ~is_toxic, CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return quality.fit(read_table(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is more likely clean than not."""
    return quality.grade(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir), CLEAN
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern-matched spans, and all spans as a string."""

    def format_spans(spans_col: str) -> Column:
        return F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    documents = read_table(spark, data_dir, "documents")
    return pii.detect_pii(
        documents, pii.fit(pii.build_distant_supervision_examples(documents))
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(proven, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERN_KINDS
        ),
        _digest(format_spans("proven")).alias("base_sha256"),
        F.concat_ws(",", format_spans("spans")).alias("spans"),
        (F.size("spans") - F.size("proven")).cast("long").alias("n_added"),
        (F.size("spans") > 0).alias("has_pii"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language_id.identify_language(
        documents, language_id.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        "dropped",
        "text",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the top `k` other embeddings by inner product for each embedding whose id is a multiple of `every`."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    return vector_search.search(
        vector_search.build_approximation_file(vectors, k),
        vectors.filter(F.col("vec_id") % every == 0),
    )


def audit_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each original document's Merkle manifest entry, a digest of its proof, and whether its copy is intact."""
    siblings = F.flatten(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    )
    proof_digest = F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256")
    results = merkle.verify_proofs(merkle.build_manifest(original), copy)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its strongest run, and digests of all runs and the collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    collapsed = periodic_runs.collapse_runs(documents)
    return collapsed.withColumn(
        "strongest", periodic_runs.strongest(F.col("runs"))
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", run_lines), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
        "n_dropped",
    )
