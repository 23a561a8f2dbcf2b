"""Text helpers for trimming, keyword extraction, tag normalization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Common words excluded from title keywords. Words under three characters are already dropped by tokenization.
STOP_WORDS = """
    and are for from has have how its new that the this was what when with you your
    using use into over under after before about more less not can will
""".split()


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_text(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    # Right-trimming scans the whole string, so skip it when the last byte is a visible ASCII character.
    ends_with_visible_ascii = F.substring(text.cast("binary"), -1, 1).between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(ends_with_visible_ascii, F.ltrim(text, F.lit(WHITE_SPACE))).otherwise(
        empty_to_null(strip(text))
    )


def non_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or all whitespace."""
    return F.when(F.ltrim(text, F.lit(WHITE_SPACE)) != "", text)


def split_list(text: Column) -> Column:
    """Split a comma-separated string into trimmed, non-blank items."""
    boundary_char = f"[^,{WHITE_SPACE}]"
    return F.regexp_extract_all(
        text, F.lit(f"{boundary_char}(?:[^,]*{boundary_char})?"), 0
    )


def words(text: Column) -> Column:
    """Tokenize into lowercase runs of three or more ASCII letters and digits, in order. Null yields an empty array.

    Tokens are extracted before lowercasing, which maps some non-ASCII letters (such as the Kelvin sign) to ASCII.
    """
    joined_tokens = F.concat_ws(
        " ", F.regexp_extract_all(text, F.lit("[A-Za-z0-9]{3,}"), 0)
    )
    return F.array_remove(F.split(F.lower(joined_tokens), " "), "")


def is_keyword(word: Column) -> Column:
    """Check that a token from `words` is not a stop word."""
    return ~word.isin(STOP_WORDS)


def distinct_keywords(text: Column) -> Column:
    """Return the text's distinct tokens, excluding stop words."""
    return F.array_except(words(text), F.lit(STOP_WORDS))


def fold_tag(tag: Column) -> Column:
    """Normalize a tag for comparison in analyses by trimming spaces and lowercasing."""
    return F.lower(F.trim(tag))


def tag_set(tags: Column) -> Column:
    """Normalize, deduplicate and sort the tags, dropping null and empty ones."""
    normalized_tags = F.transform(F.array_compact(tags), fold_tag)
    return F.sort_array(F.array_remove(F.array_distinct(normalized_tags), ""))


def truncate_text(text: Column, width: int) -> Column:
    """Limit the text to `width` characters, ending in '...' if truncated. Null becomes ''."""
    truncated = F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(
        F.coalesce(text, F.lit(""))
    )


def array_literal(values: Column) -> Column:
    """Serialize a string array losslessly as a SQL array literal, such as `{a,"b c",NULL}`."""

    def format_element(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.regexp_replace(value, r'["\\]', r"\\$0"), F.lit('"')
        )
        needs_quotes = value.rlike(r'\A(?i:null)?\z|[\s,{}"\\]')
        return (
            F.when(value.isNull(), "NULL").when(needs_quotes, quoted).otherwise(value)
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(values, format_element), ","), F.lit("}")
    )


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a Spark SQL literal."""
    if isinstance(value, int):
        return f"{value}L"
    # Escape dollar signs to prevent Spark's variable substitution.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
