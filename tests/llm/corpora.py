"""Small synthetic corpora and helpers for brute-force reference implementations."""

import random
import string

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedloom.session import run_concurrently
from tests.support import make_df

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "size",
    "words",
    "kept",
    "spans",
    "row",
    "name",
    "start",
    "digest",
    "dropped_id",
    "a.b",
)


def ascii_lower(text):
    return (text or "").translate(_LOWER_ASCII)


def words(count, seed, alphabet=string.ascii_lowercase):
    rng = random.Random(f"words {seed}")
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(words(count, seed))


def replace_random_words(text, num_edits, seed):
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng = random.Random(f"edits {seed}")
    tokens = text.split(" ")
    for new_word in words(num_edits, f"new {seed}"):
        tokens[rng.randrange(len(tokens))] = new_word
    return " ".join(tokens)


LONG_TEXT = "\n".join(generate_text(100, f"long {line}") for line in range(200))

# Null, empty, blank, non-ASCII and very long texts; a duplicate row, a duplicate ID, a null ID and min/max bigint IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (9004, "Ünï ΣΊΣΥΦΟΣ İ 漢字\u00a0😀 \x00 End"),
    (9005, LONG_TEXT),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (9007, "first text of one id"),
    (9007, "second text of one id"),
    (None, "a row without an id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "The LEAST id"),
]


def documents(records):
    """Build a DataFrame from (doc_id, text) records, adding partly null columns with conflicting names."""
    nullable_col = F.when(F.col("doc_id") % 2 == 0, "x")
    return make_df("doc_id bigint, text string", records).select(
        "*", *(nullable_col.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_texts_by_id(records):
    """Map each non-null `doc_id` to one text, for operators that treat `doc_id` as a key."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in records if doc_id is not None)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def together(*jobs):
    """Run jobs concurrently and return their results; a single small job uses only one core."""
    return run_concurrently(SparkSession.active(), *jobs)
