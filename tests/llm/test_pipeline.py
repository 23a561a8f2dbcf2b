"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from functools import partial

import pytest

import corpus_pipeline
from feedloom.llm import piece_encoding
from feedloom.operators.frames import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    replace_random_words,
    generate_text,
    together,
)
from tests.support import rows, write_parquet_file

CLEAN_DOCS = [
    (n, generate_text(60 + n, n).replace(" ", "\n", n % 3)) for n in range(60)
]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(60, -n).upper().replace(" ", "!! ")) for n in range(30)
]
TOXIC_DOCS = [
    (200 + n, f"{generate_text(60 + n, f'toxic {n}')} nincompoop") for n in range(30)
]
LABELS = [
    (doc_id, int(doc_id // 100 != 1), int(doc_id // 100 == 2))
    for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS + TOXIC_DOCS
]
RECORDS = [
    *CLEAN_DOCS,
    *LOW_QUALITY_DOCS,
    *TOXIC_DOCS,
    (300, CLEAN_DOCS[0][1].capitalize()),
    (301, replace_random_words(CLEAN_DOCS[30][1], 1, 1)),
    (302, f"{generate_text(50, 302)} {generate_text(12, 'question')}"),
    (303, LONG_TEXT),
    (303, LONG_TEXT),
    (304, None),
    (305, ""),
    (None, generate_text(50, "no id")),
]


def write_corpus(corpus_dir, records, labels, benchmark):
    write_parquet_file(
        corpus_dir / "documents.parquet",
        "doc_id bigint, text string, lang string",
        records,
    )
    write_parquet_file(
        corpus_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_parquet_file(
        corpus_dir / "benchmark.parquet", "item_id bigint, text string", benchmark
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    benchmark = [(1, generate_text(12, "question"))]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        RECORDS,
        [*LABELS, (1, None, None)],
        benchmark,
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])

    def run_stages_sequentially():
        outputs = [documents(RECORDS)]
        for _, stage in corpus_pipeline.STAGES:
            outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
        return outputs

    def collect_output_ids(stage):
        return [
            doc_id
            for (doc_id,) in rows(
                stage(spark, documents(EDGE_CASE_ROWS), corpus_dir), "doc_id"
            )
        ]

    edge_case_tasks = (
        partial(collect_output_ids, stage) for _, stage in corpus_pipeline.STAGES
    )
    stage_outputs, empty_output, *edge_case_ids = together(
        run_stages_sequentially,
        lambda: corpus_pipeline.run(spark, empty_dir),
        *edge_case_tasks,
    )
    return {"staged": stage_outputs, "empty": empty_output, "odd": edge_case_ids}


def test_each_stage_drops_expected_documents(runs):
    *filtered_dfs, _ = runs["staged"]
    ids = [{doc_id for (doc_id,) in rows(df, "doc_id")} for df in filtered_dfs]
    rejected_ids = {
        None,
        304,
        305,
        *(doc_id for doc_id, _ in LOW_QUALITY_DOCS + TOXIC_DOCS),
    }
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        rejected_ids,
        {0},
        {301},
        {302},
    ]
    assert all(
        df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
        for df in filtered_dfs
    )


def test_token_ids_decode_to_retained_texts(runs):
    decoded_df = piece_encoding.decode(
        runs["staged"][-1], piece_encoding.resolve_model_path()
    )
    assert rows(decoded_df) == [
        *CLEAN_DOCS[1:],
        (300, CLEAN_DOCS[0][1].capitalize()),
        (303, LONG_TEXT),
    ]


def test_each_stage_handles_edge_case_rows_in_isolation(runs):
    *filtered_ids, encoded_ids = runs["odd"]
    min_id, max_id = -(2**63), 2**63 - 1
    # These two documents differ only in that the second is half uppercase. In the labelled corpus, only
    # low-quality documents are uppercase.
    dropped_ids = [{9001, 9002, 9003, max_id}, {9001, min_id}, {max_id}, set()]
    assert filtered_ids == [
        sorted(set(get_texts_by_id(EDGE_CASE_ROWS)) - ids) for ids in dropped_ids
    ]
    assert len(encoded_ids) == len(EDGE_CASE_ROWS)


def test_empty_corpus_returns_no_rows(runs):
    assert runs["empty"].columns == ["doc_id", "ids", "offsets"]
    assert rows(runs["empty"]) == []
