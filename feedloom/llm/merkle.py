"""Merkle manifests: a root hash for a whole dataset and a short inclusion proof for each row.

Each row is a leaf. Each group of rows, such as a language, has a tree over its leaves sorted by id, and a top-level
tree over the groups' subroots produces the root. Digests are hex-encoded SHA-256.

A tree is partitioned into blocks of consecutive leaves, and each block hashes its own lower levels. The upper levels
are computed with a butterfly exchange. In each round, the `fanout` blocks whose indices differ only in that round's
digit exchange their current subtree roots, and each computes the same parent hash. Every block thus accumulates its
own proof bottom-up, no top-down pass is needed, and no task sees more than `fanout` blocks.

A manifest has one row per block, which stores the upper part of the proof once for all its leaves. It can be
written to Parquet; `build_proofs` and `verify_proofs` expand it to one row per leaf.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.steps import short_lived_shuffles
from feedloom.operators.frames import materialize, materialize_and_measure
from feedloom.operators.keyed import join_aggregate
from feedloom.operators.ordering import with_row_number

_BLOCK_KEY = ["tree", "block"]


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree settings: the columns hashed after `doc_id`, the grouping column and the tree shape.

    A block has `fanout ** block_levels` leaves. The block size does not affect any digest.
    """

    fields: tuple[str, ...] = ("source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block at least one level."
            )

    def leaf(self) -> Column:
        """Return a row's leaf hash. Each value is prefixed with its byte length to make the encoding unambiguous."""
        values = (F.col(name).cast("string") for name in ("doc_id", *self.fields))
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return _hash_parts(*encoded)


DEFAULT_LAYOUT = TreeLayout()


def _hash_parts(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def _build_proof_step(level_col: str, index: Column, fanout: int) -> Column:
    """Return the `left` and `right` siblings of the node at `index` in the `level_col` array."""
    offset = index % fanout
    left = F.slice(level_col, index - offset + 1, offset)
    right = F.slice(level_col, index + 2, fanout - 1 - offset)
    return F.struct(left.alias("left"), right.alias("right"))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its proof. Returns null if the leaf is null."""
    root = F.aggregate(
        proof, leaf, lambda node, step: _hash_parts(step["left"], node, step["right"])
    )
    return F.when(leaf.isNotNull(), root)


def _with_tree_levels(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Add each block's node hashes (`level0` and up) and its `height`, capped at the height of the whole tree."""
    fanout = layout.fanout
    levels = range(layout.block_levels)
    blocks = blocks.withColumn("level0", F.col("members.leaf"))
    for level in levels:
        child_starts = f"sequence(1, size(level{level}), {fanout})"
        parent_hash = (
            f"first -> sha2(concat_ws('', slice(level{level}, first, {fanout})), 256)"
        )
        blocks = blocks.selectExpr(
            "*", f"transform({child_starts}, {parent_hash}) AS level{level + 1}"
        )
    height = " + ".join(
        f"int(block > 0 OR size(members) > {fanout**level})" for level in levels
    )
    return blocks.selectExpr("*", f"{height} AS height")


def _merge_subtree_roots(roots: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly round, advancing each block's `top` from the root of `stride` blocks to that of `stride * fanout`.

    A tree's last subtree may have too few blocks to partner all the others, so its blocks are replicated to fill
    the missing lanes.
    """
    subtree_width = f"least({stride}L, width - block DIV {stride} * {stride})"
    lanes = f"IF(width > {stride}, sequence(block % {stride}, {stride - 1}L, {subtree_width}), array(block))"
    lane_window = Window.partitionBy(
        "tree", F.expr(f"block DIV {stride * fanout}"), "lane"
    )
    has_parent = F.col("width") > stride
    digit = F.expr(f"int(block DIV {stride} % {fanout})")
    updates = {
        "top": F.when(has_parent, _hash_parts("run")).otherwise(F.col("top")),
        "upper": F.when(
            has_parent, F.array_append("upper", _build_proof_step("run", digit, fanout))
        ).otherwise(F.col("upper")),
    }
    return (
        roots.selectExpr("*", f"explode({lanes}) AS lane")
        .withColumn(
            "run",
            F.sort_array(F.collect_list(F.struct("block", "top")).over(lane_window))[
                "top"
            ],
        )
        .filter(f"lane = block % {stride}")
        .withColumns(updates)
        .drop("lane", "run")
    )


def _build_trees(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Build trees over `nodes` (`tree`, `name`, `leaf`), returning each block's `members`, root `top` and `upper` proof."""
    # Identical leaves may be in any order. A unique tiebreaker lets many duplicates be split across tasks, avoiding skew.
    nodes = materialize(nodes.withColumn("copy", F.monotonically_increasing_id()))
    blocks, metrics = materialize_and_measure(
        with_row_number(nodes, "number", ["tree"], ["name", "leaf", "copy"])
        .groupBy(
            "tree",
            F.expr(f"(number - 1) DIV {layout.fanout**layout.block_levels}").alias(
                "block"
            ),
        )
        .agg(F.sort_array(F.collect_list(F.struct("name", "leaf"))).alias("members")),
        last_block=F.max("block"),
    )
    block_root = F.array(
        *(F.col(f"level{level}")[0] for level in range(layout.block_levels + 1))
    )[F.col("height")]
    empty_proof = F.array().cast(
        "array<struct<left: array<string>, right: array<string>>>"
    )
    roots = _with_tree_levels(blocks, layout).select(
        *_BLOCK_KEY, block_root.alias("top"), empty_proof.alias("upper")
    )
    roots = join_aggregate(
        roots, blocks.groupBy("tree").agg(F.count("*").alias("width")), ["tree"]
    )
    stride = 1
    while stride <= (metrics["last_block"] or 0):
        roots = _merge_subtree_roots(roots, stride, layout.fanout)
        stride = stride * layout.fanout
    return materialize(blocks.join(roots.drop("width"), _BLOCK_KEY))


def _explode_member_proofs(
    blocks: DataFrame, layout: TreeLayout, *extra_cols: str
) -> DataFrame:
    """Explode blocks into one row per member, with its fields, its full `proof` and the block's `extra_cols`."""

    def with_lower_proof(member: Column, leaf_index: Column) -> Column:
        indices = [
            (leaf_index / layout.fanout**level).cast("int")
            for level in range(layout.block_levels)
        ]
        steps = F.array(
            *(
                _build_proof_step(f"level{level}", index, layout.fanout)
                for level, index in enumerate(indices)
            )
        )
        return F.struct(
            member.alias("member"), F.slice(steps, 1, F.col("height")).alias("lower")
        )

    members = _with_tree_levels(blocks, layout).select(
        F.inline(F.transform("members", with_lower_proof)), "upper", *extra_cols
    )
    return members.select(
        "member.*", *extra_cols, F.concat("lower", "upper").alias("proof")
    )


def _build_leaves(docs: DataFrame, layout: TreeLayout) -> DataFrame:
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col(layout.group_by).cast("string")), F.lit("")
    )
    return docs.select(
        tree_key.alias("tree"),
        F.col("doc_id").cast("long").alias("name"),
        layout.leaf().alias("leaf"),
    )


def build_manifest(docs: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Build the Merkle manifest of `docs`. Each manifest row has the dataset's `root` and its group's `subroot`.

    Every input row becomes a leaf, including duplicates. Rows with a null id sort first, and rows that share an id
    are sorted by digest. Groups are sorted in byte order, nulls first. Null and empty text hash differently, long texts
    are hashed in full, columns outside the layout are ignored, and empty input produces an empty manifest.
    """
    with short_lived_shuffles(docs.sparkSession):
        blocks = _build_trees(_build_leaves(docs, layout), layout)
        root_tree = _build_trees(
            blocks.filter("block = 0").selectExpr(
                "'' AS tree", "tree AS name", "top AS leaf"
            ),
            layout,
        )
    group_proofs = _explode_member_proofs(root_tree, layout, "top").selectExpr(
        "name AS tree", "top AS root", "proof"
    )
    return join_aggregate(blocks, group_proofs, ["tree"]).selectExpr(
        *_BLOCK_KEY,
        "members",
        "top AS subroot",
        "root",
        "concat(upper, proof) AS upper",
    )


def build_proofs(manifest: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each manifest entry's `doc_id`, `leaf`, `subroot`, `root` and `proof` (sibling hashes per level, bottom-up)."""
    return _explode_member_proofs(
        manifest, layout, "subroot", "root"
    ).withColumnRenamed("name", "doc_id")


def verify_proofs(
    manifest: DataFrame, docs: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the `build_proofs` rows with `folded_root`, recomputed from `docs`, and `verified`, true if it equals `root`.

    If several rows share an entry's id, an unchanged one is used, or else the one with the smallest digest. An entry
    missing from `docs` has a null `folded_root` and fails verification. Use `unlisted` to find added rows.
    """
    actual_leaves = materialize(_build_leaves(docs, layout).drop("tree"))
    entries = manifest.select(*_BLOCK_KEY, F.inline("members"))
    entries = join_aggregate(
        entries,
        actual_leaves.select("leaf").distinct().withColumn("intact", F.col("leaf")),
        ["leaf"],
        "left",
    )
    entries = join_aggregate(
        entries,
        actual_leaves.groupBy("name").agg(F.min("leaf").alias("changed")),
        ["name"],
        "left",
    )
    member = F.struct("name", "leaf", F.coalesce("intact", "changed").alias("given"))
    # Shuffle only the digests to their blocks; the expanded proofs are much larger and are never shuffled.
    blocks = entries.groupBy(*_BLOCK_KEY).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return (
        build_proofs(blocks.join(manifest.drop("members"), _BLOCK_KEY), layout)
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("given"), F.col("proof"))
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
        .drop("given")
    )


def unlisted(
    manifest: DataFrame, docs: DataFrame, layout: TreeLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the `doc_id` and `leaf` of new or modified rows, whose leaf hash is not in the manifest."""
    manifest_leaves = manifest.select(F.explode("members.leaf").alias("leaf"))
    return (
        _build_leaves(docs, layout)
        .join(manifest_leaves, "leaf", "left_anti")
        .selectExpr("name AS doc_id", "leaf")
    )
