"""URL allowlist and blocklist filtering.

Each URL is expanded into all the lookup keys that a rule could match. A Bloom filter cascade built over all
such keys in the corpus gives an exact membership test, so pages are classified map-side, without a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.bloom_cascade import BloomCascade
from feedloom.llm.corpus import ascii_lower
from feedloom.operators.frames import create_literal_df

# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (`verdict`, `host`, `path`) rules. Read long lists from a table instead."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return create_literal_df(
        spark,
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        ),
    )


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return F.concat(verdict, F.lit(":"), host, F.lit("?"), path)


def _word_key(word: Column) -> Column:
    return F.concat(F.lit("word:"), word)


def _candidate_rules(max_labels: int, path_lengths: list[int]) -> Column:
    """Build every rule within `max_labels` and `path_lengths` that would match a row; greater structs take priority."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    prefixes = F.transform(lengths, lambda length: F.left("path", length))

    def build_rule_pair(domain: Column, prefix: Column) -> Column:
        return F.transform(
            F.lit(["allow", "block"]),
            lambda verdict: F.struct(
                (F.length(domain) + F.length(prefix)).alias("length"),
                F.length(domain).alias("host_length"),
                verdict.alias("verdict"),
                F.concat(domain, prefix).alias("rule"),
                _key(verdict, domain, prefix).alias("key"),
            ),
        )

    nested = F.transform(
        domains,
        lambda domain: F.transform(
            prefixes, lambda prefix: build_rule_pair(domain, prefix)
        ),
    )
    return F.flatten(F.flatten(nested))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) using `rules` (`verdict`: 'allow' or 'block', `host`, `path`).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins;
    ties go to the longer host, then to 'block'. If no rule matches, a page is blocked when its host, split on dots
    and hyphens, contains one of `blocked_words`. Returns `page_id`, `host` (ASCII-lowercased), `path`, `rule` and
    `verdict`.

    Each input row produces one output row, including duplicates and rows with a null id. A URL that is null or
    lacks '://' gets an empty host and path. Rules with no host or an unknown verdict are ignored, and a null rule
    path matches every path. Long URLs are not truncated, other columns are ignored, and either input may be empty.
    `pages` is scanned three times and must not change between scans.
    """
    rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    max_labels, path_lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    ).select(
        "*",
        _candidate_rules(max_labels or 1, path_lengths).alias("possible"),
        F.transform(F.split("host", "[.-]"), _word_key).alias("word_keys"),
    )
    words = create_literal_df(
        pages.sparkSession,
        F.explode(F.lit(list(blocked_words)).cast("array<string>")).alias("word"),
    )
    rule_keys = rules.select(_key(*map(F.col, rules.columns)).alias("key"))
    cascade = BloomCascade.build(
        listed=rule_keys.union(words.select(_word_key(F.col("word")))),
        universe=parsed.select(
            F.explode(F.concat("possible.key", "word_keys")).alias("key")
        ),
    )
    best_match = F.array_max(
        F.filter("possible", lambda rule: cascade.contains(rule["key"]))
    )
    keyword_verdict = F.when(
        F.exists("word_keys", lambda key: cascade.contains(key)), "block"
    ).otherwise("allow")
    return parsed.withColumn("winner", best_match).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", keyword_verdict).alias("verdict"),
    )
