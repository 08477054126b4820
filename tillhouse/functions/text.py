"""Column expressions for text cleaning: null handling, trimming, case normalisation and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers used by source exports. Matching is case-sensitive and does not trim the input.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_CATEGORY = "Unknown"

_PLAIN_WORDS_PATTERN = r"^[a-z A-Zà-öø-þÀ-ÖØ-Þ]*+\z"


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens, which by default include the empty string, with null."""
    return F.when(~text.isin(*tokens), text)


def last_byte(text: Column) -> Column:
    """Return the last UTF-8 byte of the text without decoding the string."""
    return F.substring(text.cast("binary"), -1, 1)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` only strips spaces.

    Most values start and end with visible ASCII and take a fast path, whose check costs a tenth of a full trim.
    """
    is_trimmed = text.between("!", "~") & last_byte(text).between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of a full match, ignoring surrounding whitespace, or null if there is none."""
    anchored_pattern = rf"^\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"
    return F.get(F.regexp_extract_all(text, F.lit(anchored_pattern), 1), 0)


def upper_code(text: Column) -> Column:
    """Trim and uppercase a code, such as a state code."""
    return F.upper(trim(text))


def lower_code(text: Column) -> Column:
    """Trim and lowercase a code, such as an order status or a payment type."""
    return F.lower(trim(text))


def title_case(text: Column) -> Column:
    """Capitalise every sequence of letters: ``d'ém-KA 2a`` becomes ``D'Ém-Ka 2A``.

    ``initcap`` is faster but only treats spaces as word boundaries, so it is used only for plain words.
    """

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalised).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = F.array_join(F.transform(tokens, capitalise), "")
    return F.when(text.rlike(_PLAIN_WORDS_PATTERN), F.initcap(text)).otherwise(
        title_cased
    )


def city_name(text: Column) -> Column:
    """Trim a city name and convert it to title case."""
    return title_case(trim(text))


def impute_category(text: Column) -> Column:
    """Trim a category and fill nulls with ``unknown``."""
    return F.coalesce(trim(text), F.lit(UNKNOWN_CATEGORY.lower()))


def category_label(text: Column) -> Column:
    """A readable category that is never null: ``3d_print_GEAR`` becomes ``3D Print Gear``."""
    return title_case(F.translate(impute_category(text), "_", " "))
