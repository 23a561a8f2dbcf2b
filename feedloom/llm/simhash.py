"""A sparse SimHash (Charikar, 2002) for lines: each bit is a majority vote over that bit in the feature hashes.

The features are character n-grams, and the bits are grouped into 64-bit blocks. If every n-gram contributed to every
bit, two typos in a short line would change every block wide enough to distinguish a billion lines. Instead, a line is
split into cells, and each n-gram contributes only to its cell's block. An edit then changes only part of one block.

Longer lines have more cells. Lines in the same length class share a cell layout, with half of the cells anchored at
the start and half at the end, so an insertion shifts only the cells between it and the middle. A long cell is aligned
to its first word boundary, which compensates for small shifts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 64

_MIN_CELLS = 3
# How far to scan a cell for the start of a word, and how many characters must remain for its n-grams.
_MAX_SEEK, _MIN_VOTING = 8, 12
# N-grams longer than a third of this would be no more discriminative, only more sensitive to edits.
_MAX_VOTING_FEATURES = 33


def length_class(length: Column) -> Column:
    """Bucket a line length on a log scale. Each class's upper bound is √2 times the previous one."""
    return F.floor(2 * F.log2(length + 0.25)).cast("int")


def compute_simhash_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per SimHash `block` of each `line`, indexed by `cell`, using the cell layout of `length_class`.

    That class may be lower than the line's own. Exploding to one row per block keeps the work in generated code,
    which is several times faster than higher-order array functions.
    """
    extra_cells_expr = "int(least(sqrt(shortest) / 4, length_class))"
    start_expr = (
        "IF(2 * cell < cells, cell * width + 1, length + 1 - (cells - cell) * width)"
    )
    ngram_exprs = [
        "left(voting, third)",
        "substr(voting, third + 1, third)",
        "substr(voting, 2 * third + 1)",
    ]
    return (
        lines.selectExpr(
            "*", "length(line) AS length", "int(pow(2, length_class / 2)) AS shortest"
        )
        .selectExpr(
            "*",
            f"least(greatest(2 + {extra_cells_expr}, {_MIN_CELLS}), shortest) AS cells",
        )
        .selectExpr("*", "int(shortest DIV cells) AS width")
        .selectExpr(
            "*", f"greatest(least(width - {_MIN_VOTING}, {_MAX_SEEK}), 0) AS seek"
        )
        .selectExpr("*", f"least(width - seek, {_MAX_VOTING_FEATURES}) AS span")
        .selectExpr("*", "explode(sequence(0, cells - 1)) AS cell")
        .selectExpr(
            "*",
            f"substr(line, {start_expr}, seek + span) AS head",
            "int((span + 1) DIV 3) AS third",
        )
        .selectExpr(
            "*", "substr(head, instr(left(head, seek), ' ') + 1, span) AS voting"
        )
        .selectExpr(
            "*",
            *(
                f"xxhash64({ngram}, {i}) AS vote{i}"
                for i, ngram in enumerate(ngram_exprs)
            ),
        )
        .selectExpr(
            *lines.drop("line").columns,
            "cell",
            "vote0 & (vote1 | vote2) | vote1 & vote2 AS block",
        )
    )


def excess_bit_agreement(blocks: Column, other_blocks: Column) -> Column:
    """Return the number of matching bits in two SimHashes of the same length class, minus that expected by chance."""
    hamming_distances = F.zip_with(
        blocks, other_blocks, lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    return F.aggregate(
        hamming_distances,
        F.lit(0),
        lambda acc, distance: acc + BLOCK_BITS // 2 - distance,
    )
