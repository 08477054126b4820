"""DuckDB SQL equivalents of the Spark column expressions, implemented independently.

Each package has a ``sql`` module that defines the expected results of its queries in plain SQL over
the raw tables. Tests compare Spark's results with this reference SQL; no production job runs it.
"""

from tillhouse.functions.text import MISSING_TOKENS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def present(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


def trim(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def title_case(text: str) -> str:
    """Return SQL that converts each sequence of letters to title case."""
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    capitalised = (
        r"if(regexp_matches(run, '^\p{L}'), upper(run[1]) || lower(run[2:]), run)"
    )
    joined = f"coalesce(array_to_string([{capitalised} FOR run IN {tokens}], ''), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN {joined} END"


def label(text: str) -> str:
    """Return SQL that formats a raw category as a display label."""
    return title_case(f"replace(coalesce({trim(text)}, 'unknown'), '_', ' ')")


def number(text: str) -> str:
    """Return SQL that parses a string as a double, or null if it is not numeric."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract({trim(text)}, '^{pattern}$') AS DOUBLE)"


def integer(text: str) -> str:
    """Return SQL that parses a string as a 32-bit integer, or null if it is not a whole number."""
    return f"if({number(text)} = trunc({number(text)}), try_cast({number(text)} AS INTEGER), NULL)"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds a double to two decimal places, half to even after scaling by 100."""
    hundredths = f"try_cast(round_even({amount} * 100, 0) AS DECIMAL(10, 0))"
    return f"({hundredths} * 0.01)::DECIMAL(10, 2)"


def money(text: str) -> str:
    """Return SQL that parses a string as a monetary amount, or null if it is not numeric or overflows."""
    return round_to_cents(number(text))


def time(text: str) -> str:
    """Return SQL that parses an ISO date or datetime as a timestamp truncated to seconds, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    has_valid_format = (
        f"regexp_full_match({trim(text)}, '{pattern}') AND {trim(text)} >= '0001'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast(left({trim(text)}, 19) AS TIMESTAMP) END"


def day_key(timestamp: str) -> str:
    """Return SQL that converts a timestamp to an integer YYYYMMDD date key."""
    return f"strftime({timestamp}, '%Y%m%d')::INTEGER"


def rounded_divide(total: str, count: str, precision: int = 10) -> str:
    """Return SQL for exact division rounded to two decimal places (half away from zero), or null for a zero count."""
    scaled = f"({total} * 100)::HUGEINT"
    divisor = f"nullif({count}, 0)"
    hundredths = (
        f"sign({scaled}) * ((2 * abs({scaled}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def mean(value: str) -> str:
    """Return SQL for the exact mean of the values in a group, rounded to two decimal places."""
    return rounded_divide(f"sum({value})", f"count({value})")


def total(amount: str) -> str:
    """Return SQL for the sum of the amounts in a group, or zero if there are no non-null amounts."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(20, 2)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of seconds from ``start`` to ``end``."""
    return f"date_diff('second', {start}, {end})"
