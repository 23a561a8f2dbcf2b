"""Constants and defaults shared across jobs."""

from datetime import UTC, date, datetime

STORIES = "stories"
ARTICLES = "articles"
SOURCE_NAMES = (STORIES, ARTICLES)

# The scheduler job that loads each source.
LOAD_JOBS = {STORIES: "story_load", ARTICLES: "article_load"}

# Fallback host and URL prefix for stories without their own URL.
STORY_HOST = "stories.example"
ITEM_PAGE = f"https://{STORY_HOST}/item?id="

# The date range covered by the date dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2035, 12, 31)

# Report dates use the readers' time zone; everything else is in UTC.
REPORT_TIMEZONE = "Asia/Yangon"

# Results never depend on the wall clock. By default, the named queries report as of this
# timestamp and replay history from this date.
DEFAULT_AS_OF = datetime(2026, 1, 15, 17, tzinfo=UTC)
HISTORY_START = date(2025, 12, 1)
