"""Test corpus queries against their DuckDB SQL equivalents, or their digests against the operator outputs."""

import os
from functools import partial
from hashlib import sha256

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from feedloom.llm import piece_encoding, queries, statements
from tests.llm.corpora import generate_text, together
from tests.support import assert_same_rows, rows, write_parquet_file


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stated_results(spark, sample_dir):
    result_dfs = together(
        *(
            partial(getattr(queries, name), spark, sample_dir)
            for name in statements.QUERIES_WITH_SQL
        )
    )
    return dict(zip(statements.QUERIES_WITH_SQL, result_dfs))


@pytest.mark.parametrize("name", statements.QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(stated_results, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.read_parquet(
                os.path.join(sample_dir, f"{table}.parquet")
            ).create_view(table)
        assert_same_rows(
            stated_results[name],
            connection.sql(statements.build_sql_statement(name)).to_arrow_table(),
        )


def test_near_duplicates_include_link_counts(spark, tmp_path):
    text = generate_text(40, "linked")
    records = [
        (1, text),
        (2, text),
        (3, f"{text} more"),
        (4, generate_text(40, "alone")),
    ]
    write_parquet_file(
        tmp_path / "documents.parquet", "doc_id bigint, text string", records
    )
    result_df = queries.near_duplicates(spark, str(tmp_path))
    assert rows(result_df, "doc_id", "component_id", "n_links") == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
        (4, 4, 0),
    ]


def test_tokenization_and_pii_query_digests(spark, tmp_path):
    # The phone number and email address are synthetic.
    text = "é +1 202 555 0143 and ann@mail.example"
    write_parquet_file(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string",
        [(1, text), (2, None)],
    )
    token_ids = SentencePieceProcessor(
        model_file=piece_encoding.resolve_model_path()
    ).encode(text)
    assert rows(queries.piece_round_trip(spark, str(tmp_path))) == [
        (
            1,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text),
            len(text.encode()),
        ),
        (2, 0, digest(""), digest(""), 0),
    ]
    assert rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            0,
            1,
            digest("email:22:38,phone:2:17"),
            "email:22:38,phone:2:17",
            0,
            True,
        ),
        (2, 0, 0, 0, 0, digest(""), "", 0, False),
    ]
