"""Exact and near-duplicate line removal across a corpus.

1. Normalize each line and compute a SimHash of its character n-grams. Identical lines share one `line_id`.
2. Bucket the distinct lines by each block of their SimHash. An edit affects one block, so by the pigeonhole
   principle, two lines with fewer edits than blocks share at least one bucket. The blocks depend on the line length,
   so each line is also hashed in the length classes of shorter lines that could be similar to it.
3. Link lines that share a bucket if their edit distance is within the threshold.
4. Keep the first occurrence in the corpus of each connected component.

Within a bucket, all members are first compared with the most frequent line (the leader). Members that match it are
already connected, so a cluster of variants takes one comparison per variant. The rest are sorted by their remaining
blocks and compared with their neighbours, which covers every member of a small bucket. In a large bucket, such as one
caused by template boilerplate, a final pass compares all pairs that are still unconnected, so no similar pair in a
bucket is missed. That pass is quadratic in the number of unrelated lines, and is partitioned into bounded-size tiles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.lambdas import bind_once
from feedloom.llm import simhash
from feedloom.llm.corpus import deduplicate_by_id, select_texts
from feedloom.llm.steps import short_lived_shuffles
from feedloom.operators.frames import materialize
from feedloom.operators.graphs import connected_components
from feedloom.operators.keyed import join_aggregate
from feedloom.operators.ordering import with_row_number

# Up to this length, computing the edit distance directly is cheaper than checking its bounds first.
_SHORT_LINE = 200
# The bounds are worth checking if a quarter of these evenly spaced n-grams of a long line occur in the other line.
_PROBES, _PROBE_LENGTH = 16, 10
# For the lower bound on long lines: the chunk length in characters, and the number of segments to search in.
_PIECE, _STRETCHES = 3, 24
# In a large bucket the shared block is a weak signal. Prioritize neighbours that agree on two more n-grams' worth of bits.
_LARGE_BUCKET_MIN_AGREEMENT = simhash.BLOCK_BITS // 2 + simhash.BLOCK_BITS // 4
# Approximate number of lines per side of a tile in the all-pairs comparison of a large bucket.
_TILE = 256
_PAIR_KEY = ["line_id", "other_line_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: normalized lines are linked if they share a bucket and have at least `percent` edit similarity.

    Lines share a bucket if any SimHash block matches, regardless of bucket size. `crowd` is the bucket size above
    which likely pairs are compared first; it affects performance only, never the result.
    """

    percent: int = 80
    crowd: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.crowd < 2:
            raise ValueError(
                "The similarity must be 1 to 100 percent, and a crowd two lines or more."
            )

    def are_close(self) -> Column:
        """Return whether two neighbours in a bucket of `count` members are compared before the all-pairs pass."""
        agreement = simhash.excess_bit_agreement(F.col("blocks"), F.col("other_blocks"))
        return (F.col("count") <= self.crowd) | (
            agreement >= _LARGE_BUCKET_MIN_AGREEMENT
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def normalized(lines: DataFrame) -> DataFrame:
    """Lowercase each `line` and collapse punctuation, spaces, tabs and carriage returns into single spaces."""
    line = F.col("line")
    # A single character class matches several times faster than a union, and few lines contain tabs or carriage returns.
    spaced = F.when(
        line.contains("\t") | line.contains("\r"), F.regexp_replace(line, "[\t\r]", " ")
    ).otherwise(line)
    cleaned = lines.withColumn(
        "line", F.trim(F.regexp_replace(F.lower(spaced), r"\p{P} ?", " "))
    )
    return cleaned.withColumn(
        "line",
        F.when(line.contains("  "), F.regexp_replace(line, "  +", " ")).otherwise(line),
    )


def compute_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per non-empty line and `bucket`, with `doc_id`, the zero-based `number` and the hash `line_id`.

    A bucket identifies the SimHash block of a `cell` in a `length_class`. `is_first` marks one row per line.
    """
    length = F.nullifzero(F.length("line")).cast("long")
    own_class, min_class = map(
        simhash.length_class, (length, F.ceil(length * similarity.percent / 100))
    )
    lines = (
        normalized(
            texts.select(
                "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
            )
        )
        .withColumns(
            {"line_id": F.xxhash64("line"), "own": own_class, "lowest": min_class}
        )
        .selectExpr("*", "explode(sequence(lowest, own)) AS length_class")
    )
    return simhash.compute_simhash_blocks(lines).selectExpr(
        "doc_id",
        "number",
        "line_id",
        "length_class",
        "cell",
        "length_class = own AND cell = 0 AS is_first",
        "xxhash64(length_class, cell, block) AS bucket",
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""
    min_length = F.least(F.length(one), F.length(other))
    exponents = F.sequence(
        F.log2(F.greatest(min_length, F.lit(1))).cast("int"), F.lit(0), F.lit(-1)
    )

    def extend_prefix(length: Column, exponent: Column) -> Column:
        new_length = F.least(length + F.pow(2, exponent).cast("int"), min_length)
        return F.when(other.startswith(F.left(one, new_length)), new_length).otherwise(
            length
        )

    return F.aggregate(exponents, F.lit(0), extend_prefix)


def _positional_edit_bound(one: Column, other: Column) -> Column:
    """Return a cheap upper bound on the edit distance: the cost of substituting words position by position."""

    def substitution_cost(word: Column, other_word: Column) -> Column:
        return F.when(word == other_word, 0).otherwise(
            F.greatest(F.length(word), F.length(other_word)) + 1
        )

    word_costs = F.zip_with(F.split(one, " "), F.split(other, " "), substitution_cost)
    return F.aggregate(word_costs, F.lit(0), lambda acc, cost: acc + cost)


def _word_level_edit_bound(words: Column, others: Column) -> Column:
    """Return a linear-time upper bound on the edit distance, by substituting, deleting and inserting whole words."""

    def make_state(pos: Column, other_pos: Column, edits: Column) -> Column:
        return F.struct(
            pos.alias("at"), other_pos.alias("other_at"), edits.alias("edits")
        )

    def advance(acc: Column, _: Column) -> Column:
        pos = acc["at"]
        other_pos = acc["other_at"]
        edits = acc["edits"]
        word = F.get(words, pos)
        other_word = F.get(others, other_pos)
        substituted = make_state(
            pos + 1,
            other_pos + 1,
            edits + F.greatest(F.length(word), F.length(other_word)),
        )
        next_word = F.get(words, pos + 1)
        next_other_word = F.get(others, other_pos + 1)
        return (
            F.when(
                word.eqNullSafe(other_word), make_state(pos + 1, other_pos + 1, edits)
            )
            .when(next_word == next_other_word, substituted)
            .when(
                other_word.isNull() | (next_word == other_word),
                make_state(pos + 1, other_pos, edits + F.length(word) + 1),
            )
            .when(
                word.isNull() | (next_other_word == word),
                make_state(pos, other_pos + 1, edits + F.length(other_word) + 1),
            )
            .otherwise(substituted)
        )

    return F.aggregate(
        F.concat(words, others), make_state(F.lit(0), F.lit(0), F.lit(0)), advance
    )["edits"]


def _lower_bound_exceeds(one: Column, other: Column, edits: Column) -> Column:
    """Return whether a lower bound on the edit distance exceeds `edits`, at a fraction of the exact distance's cost.

    One line is split into chunks, and an edit changes at most one of them. Every unchanged chunk occurs in the other
    line, within a window limited by the edit budget, which must also cover the difference in length. Each chunk
    missing from its window therefore requires a separate edit.
    """

    def count_missing_chunks(pair: Column) -> Column:
        def add_segment(acc: Column, start: Column) -> Column:
            chunks = F.regexp_extract_all(
                F.substr(pair.one, start, pair.stretch), F.lit(f"(?s).{{{_PIECE}}}"), 0
            )
            window = F.substr(
                pair.other,
                F.greatest(start - pair.back, F.lit(1)),
                pair.stretch + pair.edits,
            )
            num_missing = bind_once(
                window,
                lambda text: F.size(
                    F.filter(chunks, lambda chunk: ~text.contains(chunk))
                ),
            )
            return F.when(acc > pair.edits, acc).otherwise(acc + num_missing)

        return F.aggregate(
            F.sequence(F.lit(1), F.length(pair.one), pair.stretch),
            F.lit(0),
            add_segment,
        )

    length = F.length(one)
    segment_length = _PIECE * F.ceil(length / (_PIECE * _STRETCHES)).cast("int")
    lookback = ((edits + length - F.length(other)) / 2).cast("int")
    fields = {
        "one": one,
        "other": other,
        "edits": edits,
        "stretch": segment_length,
        "back": lookback,
    }
    pair = F.struct(*(value.alias(name) for name, value in fields.items()))
    is_long_enough = length > F.greatest(F.lit(_SHORT_LINE), _PIECE * edits)
    return F.when(
        is_long_enough, bind_once(pair, count_missing_chunks) > edits
    ).otherwise(False)


def _is_within_edit_distance(one: Column, other: Column, edits: Column) -> Column:
    """Return whether the edit distance is at most `edits`."""
    return ~_lower_bound_exceeds(one, other, edits) & (
        F.call_function("levenshtein", one, other, edits) >= 0
    )


def _is_candidate_pair(percent: int, prefix_length: str = "0") -> Column:
    """Return whether `line` and `other_line` are similar, or are long and overlap enough to check the bounds.

    `prefix_length` is a SQL expression for the length of their known common prefix.
    """
    min_length, max_length = (
        f"{func}(length(line), length(other_line))" for func in ("least", "greatest")
    )
    probe_positions = (
        f"sequence(1, length(line) - {_PROBE_LENGTH}, int(length(line) DIV {_PROBES}))"
    )
    probe_hits = f"size(filter({probe_positions}, at -> contains(other_line, substr(line, at, {_PROBE_LENGTH}))))"
    suffixes = [
        F.expr(f"substr({name}, {prefix_length} + 1)")
        for name in ("line", "other_line")
    ]
    max_edits = F.expr(f"int({max_length} * {100 - percent}L DIV 100)")
    is_long_match = F.expr(f"4 * {probe_hits} >= {_PROBES}") | _is_within_edit_distance(
        *suffixes, max_edits
    )
    is_short_match = F.call_function("levenshtein", *suffixes, max_edits) >= 0
    is_match = F.when(F.expr(min_length) > _SHORT_LINE, is_long_match).otherwise(
        is_short_match
    )
    return F.when(
        F.expr(f"100L * {min_length} >= {percent}L * {max_length}"), is_match
    ).otherwise(False)


def _verified(pairs: DataFrame, percent: int) -> DataFrame:
    """Add `linked`: whether the pair's edit distance is at most (100 - `percent`)% of the longer line's length."""
    max_length = "greatest(length(line), length(other_line))"
    pairs = pairs.withColumn(
        "edits", F.expr(f"int({max_length} * {100 - percent}L DIV 100)")
    )
    within_distance = F.expr("levenshtein(line, other_line, edits) >= 0")
    # Most similar lines differ only by word substitutions. Resolve those pairs here and blank their lines to save work.
    within_bound = _positional_edit_bound(F.col("line"), F.col("other_line")) <= F.col(
        "edits"
    )
    pairs = pairs.withColumn(
        "verdict",
        F.when(F.expr(max_length) <= _SHORT_LINE, within_distance).when(
            within_bound, True
        ),
    )
    pairs = pairs.withColumns(
        {
            name: F.expr(f"IF(verdict IS NULL, {name}, '')")
            for name in ("line", "other_line")
        }
    )
    # Edit distance is quadratic and unaffected by a common prefix or suffix, so strip both. Reversing exposes the suffix.
    for _ in range(2):
        pairs = pairs.withColumn(
            "equal", _common_prefix_length(F.col("line"), F.col("other_line"))
        ).withColumns(
            {
                name: F.expr(f"reverse(substr({name}, equal + 1))")
                for name in ("line", "other_line")
            }
        )
    is_linked = (
        (F.expr(max_length) <= F.col("edits"))
        | (
            _word_level_edit_bound(F.col("words"), F.col("other_words"))
            <= F.col("edits")
        )
        | _is_within_edit_distance(F.col("line"), F.col("other_line"), F.col("edits"))
    )
    word_columns = {
        "words": F.split("line", " "),
        "other_words": F.split("other_line", " "),
    }
    return pairs.withColumns(word_columns).withColumn(
        "linked", F.coalesce("verdict", is_linked)
    )


def _members(fingerprints: DataFrame) -> DataFrame:
    """Return the distinct lines of each multi-line `bucket`, with a source location and the bucket's `count` and `leader`."""
    buckets = fingerprints.groupBy("bucket").agg(
        (F.min("line_id") < F.max("line_id")).alias("is_shared")
    )
    shared_buckets = materialize(buckets.filter("is_shared"))
    members = materialize(
        fingerprints.join(shared_buckets.hint("shuffle_hash"), "bucket", "left_semi")
        .groupBy("bucket", "line_id", "length_class", "cell")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(doc_id) AS doc_id"),
            F.expr("min_by(number, doc_id) AS number"),
        )
    )
    # Break ties by id so that a cluster of variants has the same leader in all its buckets.
    leader = F.max_by("line_id", F.col("copies") + F.col("line_id") / 2.0**64).alias(
        "leader"
    )
    return materialize(
        join_aggregate(
            members,
            members.groupBy("bucket").agg(F.count("*").alias("count"), leader),
            ["bucket"],
        )
    )


def _lookup_lines(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the normalized `line` for each member's `line_id` in the first document that contains it."""
    line_refs = members.groupBy("doc_id").agg(
        F.collect_set(F.struct("number", "line_id")).alias("wanted")
    )
    return normalized(
        texts.join(line_refs.hint("shuffle_hash"), "doc_id")
        .select(F.split("text", "\n").alias("lines"), "wanted")
        .select("lines", F.inline("wanted"))
        .selectExpr("line_id", "lines[number] AS line")
    )


def _rank_bucket_members(
    members: DataFrame, lines: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's `rank` within its bucket. Members of large buckets also get `blocks`, which sets their order."""
    line_key = ["line_id", "length_class"]
    large_bucket_lines = (
        members.filter(F.col("count") > similarity.crowd)
        .select(*line_key)
        .distinct()
        .join(lines, "line_id")
    )
    blocks = F.sort_array(F.collect_list(F.struct("cell", "block")))["block"].alias(
        "blocks"
    )
    hashed = members.join(
        simhash.compute_simhash_blocks(large_bucket_lines)
        .groupBy(*line_key)
        .agg(blocks),
        line_key,
        "left",
    ).selectExpr(
        "bucket",
        "count",
        "leader",
        "line_id",
        "blocks",
        "concat(slice(blocks, cell + 2, array_size(blocks)), slice(blocks, 1, cell)) AS following",
    )
    return materialize(
        with_row_number(hashed, "rank", ["bucket"], ["following", "line_id"]).drop(
            "following"
        )
    )


def _verify_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Return the line ids of the pairs that meet the similarity threshold."""
    # Materialize first, or predicate pushdown would repeat every verification step inside the filter.
    return (
        materialize(_verified(pairs, percent).select(*_PAIR_KEY, "linked"))
        .filter("linked")
        .select(*_PAIR_KEY)
    )


def _find_large_bucket_candidates(
    large_buckets: DataFrame, lines: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs that share one of the `large_buckets` but belong to different `components`."""
    grouped = materialize(
        large_buckets.join(components, "line_id", "left").selectExpr(
            "bucket", "line_id", "coalesce(component, line_id) AS group"
        )
    )
    # Every such pair has a line outside the bucket's largest group. Those lines form the tile rows; all lines, the columns.
    bucket_stats = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, group)).group AS largest"),
            F.expr(f"ceil((sum(count) - max(count)) / {_TILE}) AS rows"),
            F.expr(f"ceil(sum(count) / {_TILE}) AS columns"),
        )
    )
    unresolved = materialize(
        join_aggregate(grouped, bucket_stats.filter("rows > 0"), ["bucket"])
    )
    buckets_by_line = unresolved.groupBy("line_id").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    members = unresolved.join(
        materialize(buckets_by_line.join(lines, "line_id")), "line_id"
    )
    # All lines in a bucket share the common prefix of its min and max, so the edit distance can skip that boilerplate.
    prefixes = members.groupBy("bucket").agg(
        F.min("line").alias("least"), F.max("line").alias("greatest")
    )
    prefixes = prefixes.select(
        "bucket",
        _common_prefix_length(F.col("least"), F.col("greatest")).alias("equal"),
    )
    left = (
        members.filter("group != largest")
        .join(materialize(prefixes), "bucket")
        .selectExpr(
            "bucket",
            "pmod(line_id, rows) AS row",
            "explode(sequence(0, columns - 1)) AS column",
            "line_id",
            "line",
            "group",
            "equal",
            "slice(buckets, 1, int(array_position(buckets, bucket)) - 1) AS earlier",
        )
    )
    right = members.selectExpr(
        "bucket",
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(line_id, columns) AS column",
        "line_id AS other_line_id",
        "line AS other_line",
        "group AS other_group",
        "largest",
        "buckets",
    )
    # Tiles are small but compute-heavy, so they must not be coalesced by size. Compare a pair in its first bucket only.
    tile_key = ["bucket", "row", "column"]
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    should_compare = F.expr(
        "(other_group = largest OR group < other_group) AND NOT arrays_overlap(earlier, buckets)"
    )
    pairs = left.repartition(num_partitions, *tile_key).join(
        right.repartition(num_partitions, *tile_key).hint("merge"), tile_key
    )
    return pairs.filter(
        F.when(should_compare, _is_candidate_pair(percent, "equal"))
    ).select(*_PAIR_KEY, "line", "other_line")


def _build_similarity_links(
    fingerprints: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (`a`, `b`) between line ids to connect all similar lines that share a bucket."""
    members = _members(fingerprints)
    lines = materialize(_lookup_lines(members, texts))
    members = _rank_bucket_members(members, lines, similarity)

    def filter_similar(pairs: DataFrame) -> DataFrame:
        other_lines = lines.toDF("other_line_id", "other_line")
        with_lines = (
            pairs.toDF(*_PAIR_KEY)
            .distinct()
            .join(lines, "line_id")
            .join(other_lines, "other_line_id")
        )
        return _verify_pairs(
            with_lines.filter(_is_candidate_pair(similarity.percent)),
            similarity.percent,
        )

    non_leaders = members.filter("line_id != leader")
    max_offset = similarity.crowd - 1
    leader_edges = filter_similar(non_leaders.select("line_id", "leader"))
    other_members = non_leaders.selectExpr(
        "bucket", "rank AS near", "line_id AS other_line_id", "blocks AS other_blocks"
    )
    linked = leader_edges.toDF("line_id", "leader")
    join_keys = ["line_id", "leader"]
    first_linked = (
        non_leaders.join(linked, join_keys)
        .groupBy("bucket")
        .agg(F.min("rank").alias("first_linked"))
    )
    # Every unlinked member scans forward, so a backward scan is only needed to reach members linked to the leader.
    min_rank = f"greatest(rank - {max_offset}, least(first_linked, rank + 1))"
    neighbours = (
        join_aggregate(
            non_leaders.join(linked, join_keys, "left_anti"),
            first_linked,
            ["bucket"],
            "left",
        )
        .selectExpr(
            "*",
            f"{min_rank} AS lowest",
            f"least(rank + {max_offset}, count) AS highest",
        )
        .filter("lowest <= highest")
        .selectExpr(
            "*", "explode(array_remove(sequence(lowest, highest), rank)) AS near"
        )
        .join(other_members, ["bucket", "near"])
        .filter(similarity.are_close())
    )
    edges = leader_edges.union(
        filter_similar(neighbours.select(F.greatest(*_PAIR_KEY), F.least(*_PAIR_KEY)))
    ).toDF("a", "b")
    large_buckets = members.filter(F.col("count") > similarity.crowd)
    if large_buckets.isEmpty():
        return edges
    components = materialize(connected_components(edges).toDF("line_id", "component"))
    candidates = _find_large_bucket_candidates(
        large_buckets, lines, components, similarity.percent
    )
    return components.union(_verify_pairs(candidates, similarity.percent)).toDF(
        "a", "b"
    )


def _find_duplicate_lines(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(texts, similarity))
    components = connected_components(
        _build_similarity_links(fingerprints, texts, similarity)
    ).toDF("line_id", "component")
    lines = fingerprints.filter("is_first")
    groups = (
        lines.groupBy("line_id")
        .count()
        .filter("count > 1")
        .join(components, "line_id", "full")
    )
    occurrences = materialize(
        lines.join(groups, "line_id").select(
            "doc_id", "number", F.coalesce("component", "line_id").alias("group")
        )
    )
    position = F.struct("doc_id", "number")
    duplicates = join_aggregate(
        occurrences,
        occurrences.groupBy("group").agg(F.min(position).alias("first")),
        ["group"],
    ).filter(position != F.col("first"))
    return materialize(
        duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("number")).alias("dropped")
        )
    )


def remove_repeated_lines(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping each group's first occurrence by `doc_id` and position.

    Returns one row per document: `doc_id`, `n_lines`, the zero-based `dropped` line numbers and the remaining `text`.

    Lines are split on line feeds, and lines without words are always kept. A null text counts as one empty line.
    Long texts and lines are hashed and compared like any other. Rows without an id are ignored, rows that share an id
    are deduplicated (see `deduplicate_by_id`), and empty input produces empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with short_lived_shuffles(docs.sparkSession):
        dropped = _find_duplicate_lines(texts, similarity)
    remaining_text = "concat_ws('\n', transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]))"
    return (
        texts.join(dropped.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            "coalesce(dropped, array()) AS dropped",
            f"IF(dropped IS NULL, text, {remaining_text}) AS text",
        )
    )
