"""Hashtag extraction, tokenization and normalization for a post's text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substring_index,
    transform,
    trim,
    when,
)

from tagtide.functions.columns import ColumnOrName

UNDETERMINED_LANGUAGE = "und"

_TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"
_HASHTAG_PATTERN = f"#({_TERM_PATTERN})"
_TOKEN_PATTERN = r"(?U)[#@]\w++|https?://\S++|(\w++)"


def _normalize_tags(tags: Column) -> Column:
    return coalesce(array_distinct(transform(tags, lambda tag: lower(tag))), array())


def text_tags(text: ColumnOrName) -> Column:
    """Extract distinct lowercase hashtags without the leading ``#``. Null input returns an empty array."""
    return _normalize_tags(regexp_extract_all(text, lit(_HASHTAG_PATTERN), 1))


def normalize_feed_hashtags(hashtags: ColumnOrName) -> Column:
    """Lowercase and deduplicate feed-provided hashtags, dropping empty ones. Null input returns an empty array."""
    return _normalize_tags(F.filter(hashtags, lambda tag: tag != ""))


def words(text: ColumnOrName) -> Column:
    """Tokenize into lowercase words, excluding hashtags, URLs and mentions. Null input returns an empty array."""
    tokens = regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 1)
    return coalesce(array_remove(tokens, ""), array())


def extract_search_terms(text: ColumnOrName) -> Column:
    """Extract lowercase search terms, keeping duplicates.

    A term is a run of letters, combining marks, digits and underscores. Null input returns an empty array.
    """
    terms = regexp_extract_all(text, lit(_TERM_PATTERN), 0)
    return coalesce(transform(terms, lambda term: lower(term)), array())


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, remove URLs, and collapse and trim whitespace."""
    without_urls = regexp_replace(lower(text), r"https?://[^ \t\n\r]*", "")
    return trim(regexp_replace(without_urls, r"[ \t\n\r]+", " "))


def client_name(source: ColumnOrName) -> Column:
    """Extract the client app name from an HTML link's text, falling back to the whole value if it is not a link."""
    link_text = regexp_substr(source, lit(r">[^<]*+<"))
    return trim(coalesce(link_text.substr(lit(2), length(link_text) - 2), source))


def base_language(code: ColumnOrName) -> Column:
    """Normalize a language code to its lowercase primary subtag, so ``EN`` and ``en-GB`` both become ``en``."""
    primary_subtag = lower(trim(substring_index(code, "-", 1)))
    return when(primary_subtag != "", primary_subtag).otherwise(UNDETERMINED_LANGUAGE)
