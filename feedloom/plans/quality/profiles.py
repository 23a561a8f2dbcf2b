"""Per-partition profiles of the silver tables, so that the daily checks and the report avoid a full scan.

A partition's profile holds row counts, null counts and min/max timestamps per posting date. Profiles can be merged
into a table-level profile, and they support partition pruning by posting time, even for late-arriving posts.
Refreshes are incremental: only partitions written since they were last profiled are read again.
"""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import to_utc
from feedloom.operators.frames import create_literal_df
from feedloom.operators.merge import redone_on_conflict
from feedloom.operators.profiling import compute_daily_profiles, merge_profiles
from feedloom.plans.posts import article_posts, story_posts
from feedloom.plans.quality import checks
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, STORIES
from feedloom.sources.table import Table
from feedloom.tables import ARTICLE_CONTENT, PARTITION_PROFILES, STORY_CONTENT
from feedloom.warehouse import Warehouse

_CONTENT_BY_SOURCE = {
    STORIES: (STORY_CONTENT, story_posts),
    ARTICLES: (ARTICLE_CONTENT, article_posts),
}


@redone_on_conflict
def _refresh_profiles(profiles: Table, content: Table, source_name: str) -> None:
    """Incrementally update the profiles to match the content table's version."""
    profiled_version = profiles.progress.get(content.spec.name, 0)
    if profiled_version > content.version:
        content.refresh()
    if profiled_version == content.version:
        return
    changed_partitions = {
        partition
        for partition, writes in content.writes.items()
        if writes[-1].revision > profiled_version
    }
    unchanged_partitions = F.from_json(
        F.lit(json.dumps([*content.writes.keys() - changed_partitions])),
        "array<string>",
    )
    unchanged_profiles = profiles.read().join(
        create_literal_df(
            content.spark, F.explode(unchanged_partitions).alias("block")
        ),
        "block",
        "left_semi",
    )
    _, select_posts = _CONTENT_BY_SOURCE[source_name]
    partition_col = content.spec.partitioning.unit().alias("block")
    new_profiles = compute_daily_profiles(
        select_posts(content.read(changed_partitions)),
        "posted_at",
        checks.REQUIRED_COLUMNS,
        partition_col,
    )
    all_profiles = unchanged_profiles.unionByName(profiles.conform(new_profiles)).hint(
        "rebalance"
    )
    profiles.replace(
        profiles.partitions, all_profiles, {content.spec.name: content.version}
    )


class ProfiledSilver:
    """The current silver story and article tables with their partition profiles, which are refreshed on construction."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._profiles = {
            name: warehouse.table(PARTITION_PROFILES[name])
            for name in _CONTENT_BY_SOURCE
        }
        self._content = {
            name: warehouse.table(spec)
            for name, (spec, _) in _CONTENT_BY_SOURCE.items()
        }
        run_concurrently(
            self._spark,
            *(
                partial(_refresh_profiles, self._profiles[n], self._content[n], n)
                for n in _CONTENT_BY_SOURCE
            )
        )

    def measure(self, as_of: datetime) -> DataFrame:
        """Compute the same metrics as `checks.measure` over all posts, reading only the profiles."""
        today = to_utc(as_of).date()
        merged_profiles = {
            name: merge_profiles(table.read(), today)
            for name, table in self._profiles.items()
        }
        return checks.profiles_to_metrics(merged_profiles, as_of)

    def content_posted(
        self, start: datetime, end: datetime | None = None
    ) -> list[DataFrame]:
        """Read the story and article tables, pruned to the partitions with posts from `start` to `end`.

        Other partitions are not even listed. Callers must still filter the rows by time.
        """
        overlaps = F.col("latest_at") >= to_utc(start)
        if end:
            overlaps &= F.col("earliest_at") <= to_utc(end)

        def read_pruned(name: str) -> DataFrame:
            partitions = (
                self._profiles[name]
                .read()
                .filter(overlaps)
                .agg(F.collect_set("block"))
                .first()[0]
            )
            return self._content[name].read(partitions)

        return run_concurrently(
            self._spark, *(partial(read_pruned, name) for name in _CONTENT_BY_SOURCE)
        )
