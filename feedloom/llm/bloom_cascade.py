"""Exact set membership without a join, using a Bloom filter cascade as in CRLite (Larisch et al., 2017).

The first filter stores the listed keys. The second stores the first filter's false positives within the
universe, the third stores the listed keys that pass the second, and so on until a filter has no false positives.
Lookups are exact for every key in that universe. The cascade's size is linear in the number of listed keys and
logarithmic in the size of the universe, and it is evaluated as a plain column expression.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize_and_measure

MAX_FILTER_BITS = 2**28

# Later filters store few keys, so a low false positive rate costs little space and saves passes.
_LATER_LEVEL_ERROR_RATE = 1 / 16


def _bit_positions(
    key: Column, level: int, num_hashes: int, num_bits: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(level), F.lit(seed), key), F.lit(num_bits))
        for seed in range(num_hashes)
    ]


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade: a bit array packed into 64-bit `words`, with `hashes` hash functions per key."""

    level: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, level: int, error_rate: float, max_bits: int
    ) -> "BloomFilter":
        """Build a filter from `count` keys, sized for a false positive rate of `error_rate`."""
        num_hashes = max(1, round(-math.log2(error_rate)))
        words = [0] * (int(count * num_hashes / math.log(2)) // 64 + 1)
        if len(words) * 64 > max_bits:
            raise ValueError(
                f"{count} keys need a filter of more than {max_bits} bits."
            )
        nonzero_words = (
            keys.select(
                F.explode(
                    F.array(
                        *_bit_positions(
                            F.col("key"), level, num_hashes, len(words) * 64
                        )
                    )
                ).alias("bit")
            )
            .groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))"))
        )
        for index, word in nonzero_words.collect():
            words[index] = word
        return cls(level, num_hashes, words)

    def admits(self, key: Column) -> Column:
        """Return whether the filter might contain `key`. False positives are possible; false negatives are not."""
        # Pass one string that Spark constant-folds into an array; a list literal would be sent element by element.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        bit_positions = _bit_positions(
            key, self.level, self.hashes, len(self.words) * 64
        )
        return F.forall(
            F.array(*bit_positions),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternate between listed and unlisted keys, each storing the previous one's false positives."""

    filters: list[BloomFilter]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, max_bits: int = MAX_FILTER_BITS
    ) -> "BloomCascade":
        """Build a cascade that encodes which keys of `universe` are in `listed`.

        Both inputs need a non-null `key` column, which may contain duplicates. The universe is counted and then
        filtered map-side, so only keys that pass the first filter are shuffled. Raises ValueError if there are
        so many listed keys that a filter would exceed `max_bits`.
        """
        listed = listed.select("key").distinct()
        count = listed.count()
        # At this rate the first filter has about as many false positives as keys.
        error_rate = min(0.5, max(count, 1) / max(universe.count(), 1))
        filters = [BloomFilter.of(listed, count, 0, error_rate, max_bits)]
        candidates = (
            universe.filter(filters[0].admits(F.col("key")))
            .select("key", F.lit(False).alias("listed"))
            .unionByName(listed.withColumn("listed", F.lit(True)))
            .groupBy("key")
            .agg(F.bool_or("listed").alias("listed"))
        )
        while True:
            is_false_positive = F.col("listed") == (len(filters) % 2 == 0)
            candidates, metrics = materialize_and_measure(
                candidates, mistakes=F.count_if(is_false_positive)
            )
            if not metrics["mistakes"]:
                return cls(filters)
            false_positives = candidates.filter(is_false_positive)
            filters.append(
                BloomFilter.of(
                    false_positives,
                    metrics["mistakes"],
                    len(filters),
                    _LATER_LEVEL_ERROR_RATE,
                    max_bits,
                )
            )
            candidates = candidates.filter(filters[-1].admits(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is listed, i.e. the first filter to reject it stores unlisted keys."""
        level_results = (
            F.when(~bloom.admits(key), bloom.level % 2 == 1) for bloom in self.filters
        )
        return F.coalesce(*level_results, F.lit(len(self.filters) % 2 == 1))
