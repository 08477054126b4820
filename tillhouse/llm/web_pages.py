"""Extract the host and visible text from raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_INVISIBLE_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z))"
)
# Inline HTML elements. All other tags are treated as line breaks.
_INLINE_TAG_PATTERN = r"(?i)</?(?:a|abbr|b|cite|code|em|font|i|img|mark|q|s|small|span|strong|sub|sup|time|u)\b[^<>]*+>"
_OTHER_TAGS_PATTERN = r"<[/!?A-Za-z][^<>]*+>\s*+(?:<[/!?A-Za-z][^<>]*+>\s*+)*+"


def host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract visible text from HTML, separating blocks with newlines. HTML entities are not decoded."""
    visible_html = F.regexp_replace(
        F.regexp_replace(html, _INVISIBLE_CONTENT_PATTERN, ""), _INLINE_TAG_PATTERN, ""
    )
    return F.btrim(
        F.regexp_replace(visible_html, _OTHER_TAGS_PATTERN, "\n"), F.lit("\n")
    )
