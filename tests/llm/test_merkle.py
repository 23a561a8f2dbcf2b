"""Test Merkle manifests against reference trees hashed level by level in plain Python."""

from dataclasses import replace
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedloom.llm import merkle
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, together
from tests.support import make_df, rows

# Sizes cover single leaves, and full and partial sibling groups and blocks. The last two keys sort differently in UTF-16.
GROUP_SIZES = {
    None: 3,
    "": 1,
    "a": 8,
    "b": 9,
    "c": 64,
    "d": 65,
    "e": 530,
    "～": 2,
    "😀": 17,
}
LANGS = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
RECORDS = [
    *(
        (n * 7919 % 1009 - 100, f"site {n % 3}", lang, n, f"Text {n}")
        for n, lang in enumerate(LANGS)
    ),
    *((doc_id, None, "odd", None, text) for doc_id, text in EDGE_CASE_ROWS),
]
LAYOUTS = {
    "usual": merkle.DEFAULT_LAYOUT,
    "small blocks": merkle.TreeLayout(block_levels=1),
    "ternary": merkle.TreeLayout(fanout=3, block_levels=1),
}


def make_dataset_df(records):
    df = make_df(
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
        records,
    )
    return df.select(
        "*",
        *(
            F.lit("x").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "tree", "leaf", "block")
        ),
    )


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(record):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def build_reference_tree(nodes, fanout):
    """Return the root hash and the inclusion proof for each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            first_sibling = leaf_index // span // fanout * fanout
            proof.append(
                {
                    "left": nodes[first_sibling:node_index],
                    "right": nodes[node_index + 1 : first_sibling + fanout],
                }
            )
        nodes, span = [
            digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)
        ], span * fanout
    return nodes[0], proofs


def brute_force(records, fanout):
    langs = sorted(
        {record[2] for record in records},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in records
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [
        build_reference_tree([leaf for *_, leaf in group], fanout) for group in groups
    ]
    root, upper_proofs = build_reference_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, leaf, subroot, root, lower_proof + upper_proof)
        for group, (subroot, lower_proofs), upper_proof in zip(
            groups, trees, upper_proofs
        )
        for (_, doc_id, leaf), lower_proof in zip(group, lower_proofs)
    ]


@pytest.fixture(scope="module")
def manifests():
    manifest_dfs = together(
        *(
            partial(merkle.build_manifest, make_dataset_df(RECORDS), layout)
            for layout in LAYOUTS.values()
        )
    )
    return dict(zip(LAYOUTS, manifest_dfs))


@pytest.mark.parametrize("name", LAYOUTS)
def test_roots_and_proofs_match_reference_trees(manifests, name):
    actual = rows(merkle.build_proofs(manifests[name], LAYOUTS[name]))
    assert sorted(actual, key=str) == sorted(
        brute_force(RECORDS, LAYOUTS[name].fanout), key=str
    )


def test_persisted_manifest_detects_changed_missing_and_added_rows(
    spark, manifests, tmp_path
):
    manifests["usual"].write.parquet(str(tmp_path / "manifest"))
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    (edited, moved, missing), added = RECORDS[100:103], (5000, "site", "a", 1, "new")
    changed = [
        (*edited[:4], edited[4].lower()),
        (*moved[:2], "other", *moved[3:]),
        (9001, None, "odd", None, ""),
    ]
    modified_df = make_dataset_df(
        [
            *RECORDS[:100],
            *(row for row in RECORDS[103:] if row[0] != 9001),
            *changed,
            added,
        ]
    )

    results = rows(
        merkle.verify_proofs(manifest_df, modified_df),
        "doc_id",
        "folded_root = root",
        "verified",
    )
    assert len(results) == len(RECORDS)
    assert {result for result in results if result[1:] != (True, True)} == {
        *((row[0], False, False) for row in changed),
        (missing[0], None, False),
    }
    assert rows(merkle.unlisted(manifest_df, modified_df)) == sorted(
        (row[0], compute_leaf_hash(row)) for row in [*changed, added]
    )


def test_single_row_is_its_own_root_and_empty_input_has_no_root():
    single_row_manifest, empty_manifest = together(
        *(
            partial(merkle.build_manifest, make_dataset_df(RECORDS[:count]))
            for count in (1, 0)
        )
    )
    leaf = compute_leaf_hash(RECORDS[0])
    assert rows(
        merkle.verify_proofs(single_row_manifest, make_dataset_df(RECORDS[:1]))
    ) == [(RECORDS[0][0], leaf, leaf, leaf, [], leaf, True)]
    assert (
        rows(merkle.verify_proofs(empty_manifest, make_dataset_df(RECORDS[:1]))) == []
    )


def test_rejects_invalid_layout():
    with pytest.raises(ValueError):
        replace(merkle.DEFAULT_LAYOUT, fanout=1)
