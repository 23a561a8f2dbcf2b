"""Tests for the Jaccard similarity join and its prefix tree, checked against an all-pairs comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import jaccard_join
from feedloom.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    get_texts_by_id,
    components,
    documents,
    replace_random_words,
    generate_text,
    together,
    words,
)
from tests.support import rows

SLIDING_WINDOW_WORDS = words(400, "sliding")
RECORDS = [
    *EDGE_CASE_ROWS,
    (1, replace_random_words(LONG_TEXT, 100, 1)),
    # Sharing 3 of 4 shingles is exactly at the threshold; 2 of 4 and 2 of 3 are below it.
    (2, "a b c d e f g h"),
    (3, "A b\tc d\ne  f g"),
    (4, "a b c d e f"),
    (5, "few words"),
    (6, "Few  words"),
    (7, "words few"),
    (8, "la " * 50),
    (9, "la " * 7),
    # A chain where only adjacent documents match, a cluster of varying similarity, and a widely shared passage.
    *(
        (100 + n, " ".join(SLIDING_WINDOW_WORDS[10 * n : 10 * n + 100]))
        for n in range(30)
    ),
    *(
        (200 + n, replace_random_words(generate_text(120, "family"), n % 7, n))
        for n in range(120)
    ),
    *(
        (400 + n, f"{generate_text(60, 'shared')} {generate_text(n, n)}")
        for n in range(40)
    ),
]


def brute_force(records):
    shingles = {}
    for doc_id, text in get_texts_by_id(records).items():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap >= 75 * len(shingles[left] | shingles[right])
    ]
    endpoints = [doc_id for edge in edges for doc_id in edge]
    return [
        (doc_id, len(shingles[doc_id]), component_id, endpoints.count(doc_id))
        for doc_id, component_id in components(shingles, edges).items()
    ]


@pytest.fixture(scope="module")
def similar():
    docs_df = documents(RECORDS)
    result_dfs = together(
        lambda: jaccard_join.find_near_duplicates(docs_df),
        lambda: jaccard_join.find_near_duplicates(
            docs_df, count_links=True, tree_shingles=2000
        ),
        lambda: jaccard_join.find_near_duplicates(docs_df.limit(0)),
    )
    return dict(zip(["usual", "counted", "empty"], result_dfs))


def test_components_match_brute_force(similar):
    assert rows(similar["usual"]) == [row[:3] for row in brute_force(RECORDS)]


def test_link_counts_match_brute_force_with_many_small_trees(similar):
    assert rows(similar["counted"]) == brute_force(RECORDS)


def test_links_documents_left_unconnected_by_initial_probes(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SCOUTS", 1)
    sparse_cluster = [
        (n, replace_random_words(generate_text(100, "loose"), 2 + n % 2, n))
        for n in range(300)
    ]
    result_df = jaccard_join.find_near_duplicates(
        documents(sparse_cluster), tree_shingles=5000
    )
    assert rows(result_df) == [row[:3] for row in brute_force(sparse_cluster)]


def test_large_cluster_avoids_all_pairs_comparison(monkeypatch):
    original_tasks = jaccard_join._tasks
    comparison_counts = []

    def tasks_spy(*args):
        tasks_df = original_tasks(*args)
        pair_counts_df = tasks_df.groupBy("crowd", "tree", "shift").agg(
            F.expr("count_if(stored) * count_if(NOT stored) AS pairs")
        )
        comparison_counts.extend(
            num_pairs for (num_pairs,) in rows(pair_counts_df, "pairs")
        )
        return tasks_df

    monkeypatch.setattr(jaccard_join, "_tasks", tasks_spy)
    cluster = [
        (n, replace_random_words(generate_text(100, "tight"), 1, n))
        for n in range(3000)
    ]
    assert rows(
        jaccard_join.find_near_duplicates(documents(cluster))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(comparison_counts) < 200 * len(cluster)


def test_empty_input(similar):
    assert rows(similar["empty"]) == []


def test_keeps_one_document_per_component(similar):
    deduped_df = jaccard_join.drop_near_duplicates(documents(RECORDS), similar["usual"])
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert rows(deduped_df, "doc_id") == sorted(
        {(row[2],) for row in brute_force(RECORDS)}
    )


TOKEN_SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=300)
@given(TOKEN_SETS_STRATEGY, TOKEN_SETS_STRATEGY, st.integers(1, 100))
def test_prefix_tree_search_matches_brute_force(
    indexed_sets, probe_sets, threshold_pct
):
    def to_arrays(token_sets):
        return [np.array(sorted(tokens)) for tokens, _ in token_sets], np.array(
            [len(tokens) + num_unique for tokens, num_unique in token_sets]
        )

    matches = PrefixTree(*to_arrays(indexed_sets)).search(
        *to_arrays(probe_sets), threshold_pct
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, (tokens, num_unique) in enumerate(indexed_sets)
        for probe_id, (probe_tokens, probe_num_unique) in enumerate(probe_sets)
        if 100 * len(tokens & probe_tokens)
        >= threshold_pct * (len(tokens | probe_tokens) + num_unique + probe_num_unique)
    ]
