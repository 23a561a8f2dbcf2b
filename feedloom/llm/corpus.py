"""Corpus loading and document transformations shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import session
from feedloom.operators.frames import materialize_and_measure

# About 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000

# Characters that are safe to pass to `lower`: of these, it only changes A-Z.
_LOWERCASE_SAFE_CHARS = r"\x00-\x7F\p{Ll}"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and cap the byte size of Arrow batches sent to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return session.configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Make `doc_id` a unique key, for operators that compare documents with each other.

    Drops rows with a null id and keeps the row with the lexicographically greatest text for each id. The
    duplicate check reads only the id column, so texts aren't shuffled when the ids are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", F.struct("text", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def exclude_docs(
    docs: DataFrame,
    excluded_docs: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on `doc_id`, preserving all columns.

    The excluded ids are counted first. Up to `max_broadcast_ids` are broadcast, which avoids shuffling the texts.
    """
    ids, metrics = materialize_and_measure(
        excluded_docs.select(F.col("doc_id").alias("dropped_id")), ids=F.count("*")
    )
    # Above the limit, a partition's ids are still tiny relative to its texts. A shuffle hash join avoids sorting the texts.
    ids = ids.hint(
        "broadcast" if metrics["ids"] <= max_broadcast_ids else "shuffle_hash"
    )
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, mapping null to an empty string. Several times faster than `translate`."""
    runs = F.regexp_extract_all(
        text, F.lit(f"[{_LOWERCASE_SAFE_CHARS}]+|[^{_LOWERCASE_SAFE_CHARS}]+"), 0
    )
    lowered = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(f"^[{_LOWERCASE_SAFE_CHARS}]"), F.lower(run)
        ).otherwise(run),
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.coalesce(
        F.when(is_ascii, F.lower(text)).otherwise(F.concat_ws("", lowered)), F.lit("")
    )
