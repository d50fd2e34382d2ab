"""Column expressions for the string and date rules shared by every job.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python's str.isspace() accepts: the characters that
# str.strip(), str.rstrip() and the regex \s remove. Java's \s is ASCII-only,
# so the set is spelled out.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# A word token: a run of two or more Unicode letters, digits or underscores,
# which is what Python's (?u)\b\w\w+\b matches.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (Python's str.strip())."""
    return F.call_function("btrim", _col(c), F.lit(WHITESPACE_CHARS))


def urstrip(c: Column | str) -> Column:
    """Strip Unicode white space at the end only (Python's str.rstrip())."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS + r"+\z", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only strings."""
    c = _col(c)
    return c.isNull() | (F.length(ustrip(c)) == 0)


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one space and strip the ends."""
    return ustrip(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "))


def clip_text(c: Column | str, max_chars: int) -> Column:
    """Cut to ``max_chars`` code points without ending on a partial word.

    Text that fits is unchanged. Otherwise the prefix of ``max_chars``
    characters loses its last space and everything after it; with no space
    in the prefix the hard cut stands.
    """
    c = _col(c)
    cut = F.substring(c, 1, max_chars)
    return F.when(F.length(c) <= max_chars, c).otherwise(
        F.regexp_replace(cut, r" [^ ]*\z", "")
    )


def tokens(c: Column | str) -> Column:
    """Lowercased word tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def url_host(c: Column | str) -> Column:
    """Lowercased host of a URL: the text between '://' and the next '/', '?', '#' or the end."""
    return F.lower(F.regexp_extract(_col(c), r"^[^:/?#]*://([^/?#]*)", 1))


# Display dates such as '3 March 2024': day (one or two digits), space,
# English month name, space, four-digit year.
DISPLAY_DATE_SHAPE = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}\z"
DISPLAY_DATE_FORMAT = "d MMMM yyyy"


def parse_display_date(c: Column | str, formats: tuple | None = None) -> Column:
    """Parse a display date; 'N/A', invalid calendar dates and other text give null.

    By default the text, stripped at both ends, must look like '3 March 2024'
    (month names in any case). With ``formats`` (Spark datetime patterns) the
    first pattern that parses the stripped text wins.
    """
    s = ustrip(c)
    if formats:
        return F.coalesce(*[F.try_to_date(s, f) for f in formats])
    return F.when(
        s.rlike(DISPLAY_DATE_SHAPE),
        F.try_to_date(F.initcap(s), DISPLAY_DATE_FORMAT),
    )


# SQL fragments that restate the rules above for engines with RE2 regular
# expressions (used by the DuckDB statements that check the jobs).
RE2_WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)


def sql_strip(expr: str) -> str:
    """SQL expression: ``expr`` without Unicode white space at both ends."""
    ws = RE2_WHITESPACE_CLASS
    return f"regexp_replace(regexp_replace({expr}, '^{ws}+', ''), '{ws}+$', '')"


def sql_rstrip(expr: str) -> str:
    """SQL expression: ``expr`` without trailing Unicode white space."""
    return f"regexp_replace({expr}, '{RE2_WHITESPACE_CLASS}+$', '')"


def sql_is_blank(expr: str) -> str:
    """SQL predicate: ``expr`` is null, empty or only Unicode white space."""
    return f"({expr} IS NULL OR regexp_full_match({expr}, '{RE2_WHITESPACE_CLASS}*'))"


SQL_HOST = "lower(regexp_extract(url, '^[^:/?#]*://([^/?#]*)', 1))"


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
