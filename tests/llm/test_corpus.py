"""Tests for excluding documents by ID on both sides of the broadcast threshold."""

import pytest

from feedloom.llm.corpus import exclude_docs
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import make_df, get_executed_plan, rows


@pytest.mark.parametrize("bound, shuffles_texts", [(4, False), (3, True)])
def test_exclude_docs_shuffles_only_above_broadcast_threshold(bound, shuffles_texts):
    docs_df = documents(EDGE_CASE_ROWS)
    filtered_df = exclude_docs(
        docs_df, make_df("doc_id bigint", [(9005,), (9006,), (9006,), (None,)]), bound
    )
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == rows(
        documents([row for row in EDGE_CASE_ROWS if row[0] not in (9005, 9006)]),
        "doc_id",
    )
    assert (
        "Exchange hashpartitioning" in get_executed_plan(filtered_df)
    ) == shuffles_texts
