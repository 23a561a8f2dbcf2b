"""Diagnose why a dimension table and a report derive different domains from the same URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import urls


def compare_domain_rules(
    story_content: DataFrame, article_content: DataFrame
) -> DataFrame:
    """Return each distinct URL with its row count and its domain under each of the four extraction rules."""
    all_urls = story_content.select("url").union(article_content.select("url")).dropna()
    rules = (
        urls.authority_domain,
        urls.clean_domain,
        urls.dim_domain,
        urls.report_domain,
    )
    url_counts = all_urls.groupBy("url").agg(F.count("*").alias("row_count"))
    return url_counts.withColumns({rule.__name__: rule(F.col("url")) for rule in rules})
