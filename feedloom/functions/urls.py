"""The warehouse's four URL domain extraction rules, and the join key for matching links.

The rules differ intentionally, because existing dimensions and published reports depend on them. For
`HTTPS://WWW.A.com:80/x` they return `WWW.A.com:80` (authority), `www.a.com:80` (clean), `https:`
(dimension) and `a.com:80` (report).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import empty_to_null
from feedloom.settings import ITEM_PAGE, STORY_HOST


def _extract_authority(url: Column) -> Column:
    return empty_to_null(
        F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    )


def authority_domain(url: Column) -> Column:
    """Return a story's domain for the star schema: the raw URL authority, defaulting to `STORY_HOST`."""
    return F.coalesce(_extract_authority(url), F.lit(STORY_HOST))


def clean_domain(url: Column) -> Column:
    """Strip a leading 'www.' (case-sensitive) from the authority, then lowercase it. Return null if there is none."""
    return F.lower(F.regexp_replace(_extract_authority(url), r"^www\.", ""))


def dim_domain(url: Column) -> Column:
    """Return an article's domain for the star schema, or 'unknown' if it is missing.

    The domain is the lowercased text up to the first '/', after removing any HTTP(S) scheme (case-sensitive).
    """
    host = F.regexp_extract(url, r"^(?:https?://)?([^/]*)", 1)
    return F.coalesce(F.lower(empty_to_null(host)), F.lit("unknown"))


def report_domain(url: Column) -> Column:
    """Return the domain used in reports: lowercased, without the HTTP(S) scheme or 'www.'. It may be empty."""
    return F.regexp_extract(F.lower(url), r"^(?:https?://)?(?:www\.)?([^/]*)", 1)


def link_key(url: Column) -> Column:
    """Normalize a URL into a join key: lowercased, without scheme, 'www.', query, fragment or trailing '/'."""
    host_and_path = F.regexp_extract(
        F.lower(url), r"^(?:https?://)?(?:www\.)?([^?#]*)", 1
    )
    return F.rtrim(host_and_path, F.lit("/"))


def build_item_url(item_id: Column) -> Column:
    """Build the URL of an item's page on the story site."""
    return F.concat(F.lit(ITEM_PAGE), item_id)
