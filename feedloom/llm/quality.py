"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score into a probability for
each grade. These give the expected grade, used for ranking, and the probability of reaching a given grade,
used for filtering. The model is fitted on a bounded sample of rated documents and applied without a shuffle.

Any feature in the sample can get a weight; an L1 penalty keeps most at zero. Training uses an active set method:
after each round, Spark aggregates the gradient of every feature, and features whose absolute gradient exceeds the
penalty are added to the active set. When there are none left, the weights are optimal over all features.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedloom.llm.corpus import deduplicate_by_id, select_texts, exclude_docs
from feedloom.llm.ordinal import (
    SparseMatrix,
    fit_cumulative_link,
    compute_loss_and_gradients,
    sigmoid,
)
from feedloom.llm.shingles import distinct
from feedloom.llm.steps import list_array, slice_text_batches, get_utf8_texts
from feedloom.operators.frames import materialize

MAX_LABELED_ROWS = 10_000

# Maximum number of features added to the active set in the first round. Later rounds may double the set's size.
_FIRST_INTAKE = 400
# The hash space is large enough that the thousands of words in a long text don't collide with the few informative ones.
_WORD_SLOTS = 2**56
# The first 4 to 7 bytes of a longer word approximate its stem, so learned weights generalize to other word forms.
_STEM_MASKS = np.array([[2 ** (8 * length) - 1] for length in range(4, 8)])
_SLICE_BYTES = 2 * 1024**2
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Byte classes. Class 0 covers all remaining bytes: lowercase and non-ASCII.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SHAPE_SLOTS = _WORD_SLOTS + np.arange(_NUM_BYTE_CLASSES**2 + 1)
# Shape features are small fractions. Scaling makes them comparable to word features under the same penalty.
_SHAPE_SCALE = 100


def features_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature slots in ascending order, and their values.

    Each distinct word and stem is a binary feature, so a single word can affect the score of a text of any length.
    Shape features hold the relative frequency of each byte class bigram and of immediately repeated words.
    """
    words = text.lower().translate(_PUNCTUATION_TO_SPACE).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    ) & (_WORD_SLOTS - 1)
    prefixes = np.array(words, "S8").view("<i8")
    word_slots = distinct(
        np.append(hashes, (prefixes & _STEM_MASKS)[prefixes & ~_STEM_MASKS != 0])
    )
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    bigram_freqs = np.bincount(
        classes[:-1] * _NUM_BYTE_CLASSES + classes[1:], minlength=_NUM_BYTE_CLASSES**2
    ) / max(len(text) - 1, 1)
    shape_freqs = np.append(
        bigram_freqs, sum(map(eq, words, words[1:])) / max(len(words), 1)
    )
    return np.append(word_slots, _SHAPE_SLOTS), np.append(
        np.ones(len(word_slots)), _SHAPE_SCALE * shape_freqs
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: `weights` for the selected feature `slots`, and `thresholds` between consecutive `grades`."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def score(self, text: bytes) -> float:
        """Return a text's linear score, on the same scale as the thresholds."""
        slots, values = features_of(text)
        indices = np.searchsorted(slots, self.slots)
        return self.weights @ (values[indices] * (slots[indices] == self.slots))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return one row of grade probabilities per score."""
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        slots, values = map(list_array, zip(*map(features_of, get_utf8_texts(batch))))
        yield batch.drop_columns("text").append_column("slots", slots).append_column(
            "values", values
        )


def _extract_sparse_entries(
    batch: pa.RecordBatch, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a sample batch's features into row indices (into the sorted `doc_ids`), slots and values."""
    rows = np.searchsorted(doc_ids, batch["doc_id"].to_numpy())[
        batch["slots"].value_parent_indices().to_numpy()
    ]
    return (
        rows,
        batch["slots"].flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )


def _select_slots_by_gradient(
    sample: DataFrame,
    doc_ids: np.ndarray,
    row_gradients: np.ndarray,
    active_slots: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the inactive slots with the largest absolute gradients, among those that exceed the penalty."""

    def compute_partial_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, slots, values = _extract_sparse_entries(batch, doc_ids)
            slots, inverse = np.unique(slots, return_inverse=True)
            sums = np.bincount(inverse, values * row_gradients[rows])
            is_new = ~np.isin(slots, active_slots)
            yield pa.record_batch({"slot": slots[is_new], "gradient": sums[is_new]})

    candidates = (
        sample.mapInArrow(compute_partial_gradients, "slot bigint, gradient double")
        .groupBy("slot")
        .agg(F.round(F.abs(F.sum("gradient")), 6).alias("steepness"))
        .filter(F.col("steepness") > penalty)
    )
    top_candidates = candidates.orderBy(F.desc("steepness"), "slot").take(
        max(_FIRST_INTAKE, len(active_slots))
    )
    return np.array([row.slot for row in top_candidates], np.int64)


def _append_feature_columns(
    features: SparseMatrix,
    sample: DataFrame,
    doc_ids: np.ndarray,
    new_slots: np.ndarray,
) -> SparseMatrix:
    """Return the feature matrix with a column appended for each of `new_slots`, which must be sorted."""

    def select_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, slots, values = _extract_sparse_entries(batch, doc_ids)
            mask = np.isin(slots, new_slots) & (values != 0)
            yield pa.record_batch(
                {
                    "row": rows[mask],
                    "column": np.searchsorted(new_slots, slots[mask]),
                    "value": values[mask],
                }
            )

    entries = sample.mapInArrow(
        select_entries, "row bigint, column bigint, value double"
    ).toArrow()
    rows, columns, values = (
        column.to_numpy() for column in entries.sort_by("row").columns
    )
    num_rows, num_cols = features.shape
    return SparseMatrix(
        *map(np.append, features[:3], (rows, columns + num_cols, values)),
        (num_rows, num_cols + len(new_slots)),
    )


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_LABELED_ROWS,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model to document `ratings` (`doc_id` and an integer `grade`; higher is better).

    At most `max_rows` rated documents are sampled by a hash of their id, with all their features. Only feature
    columns that could get a nonzero weight under the `penalty` are collected to the driver. Ratings with a null or
    no matching document are ignored, and a document with several ratings gets the lowest. With only one grade the
    model always predicts it; with no ratings it rejects nothing and predicts no grade.
    """
    texts = deduplicate_by_id(select_texts(docs))
    sampled_ratings = (
        ratings.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = materialize(
        texts.join(F.broadcast(sampled_ratings), "doc_id").mapInArrow(
            _featurize_batches,
            "doc_id bigint, grade bigint, slots array<bigint>, values array<double>",
        )
    )
    labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    doc_ids, (grades, levels) = labels["doc_id"].to_numpy(), np.unique(
        labels["grade"].to_numpy(), return_inverse=True
    )
    slots = np.zeros(0, np.int64)
    if len(grades) < 2:
        return QualityModel(slots, np.zeros(0), np.zeros(0), grades)
    features = SparseMatrix.of(np.zeros((len(doc_ids), 0)))
    new_slots = _SHAPE_SLOTS
    warm_start = None
    while len(new_slots):
        slots = np.append(slots, new_slots)
        features = _append_feature_columns(features, sample, doc_ids, new_slots)
        weights, thresholds = warm_start = fit_cumulative_link(
            features, levels, penalty, warm_start
        )
        _, row_gradients, _ = compute_loss_and_gradients(
            features.row_sums(weights), thresholds, levels
        )
        new_slots = np.sort(
            _select_slots_by_gradient(sample, doc_ids, row_gradients, slots, penalty)
        )
    return QualityModel(slots[weights != 0], weights[weights != 0], thresholds, grades)


def _grade_batches(
    batches: Iterator[pa.RecordBatch], model: QualityModel, min_grade: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        probabilities = model.probabilities(
            np.array([model.score(text) for text in get_utf8_texts(batch)])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_grade": probabilities @ model.grades,
                "tail_probability": probabilities[:, model.grades >= min_grade].sum(
                    axis=1
                ),
                "has_text": batch["has_text"],
            }
        )


def grade(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's `doc_id`, `expected_grade`, `tail_probability` of `min_grade` or better, and `kept`.

    A document is kept if that probability is at least `min_probability` and its text is not null or blank. Each
    input row produces one output row, including duplicates and rows with a null id. Long texts are not truncated,
    other columns are ignored, and empty input gives an empty result.
    """
    texts = select_texts(docs).withColumn("has_text", F.col("text").rlike(r"(?U)\S"))
    if len(model.grades):
        graded = texts.mapInArrow(
            partial(_grade_batches, model=model, min_grade=min_grade),
            "doc_id bigint, expected_grade double, tail_probability double, has_text boolean",
        )
    else:
        graded = texts.selectExpr(
            "doc_id",
            "double(NULL) AS expected_grade",
            "1D AS tail_probability",
            "has_text",
        )
    passes_filter = F.col("has_text") & (F.col("tail_probability") >= min_probability)
    return graded.withColumn("kept", passes_filter).drop("has_text")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that `grade` keeps, deduplicated (see `deduplicate_by_id`) and with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_docs(
        docs, grade(docs, model, min_grade, min_probability).filter("NOT kept")
    )
