"""Text rules: missing-value tokens, white space stripping and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a CSV reader treats as missing by default, besides the empty field.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Characters that Python's str.strip() removes, as a Java regex class: tab,
# newline, vertical tab, form feed, return, space, the separators 0x1c-0x1f,
# NEL, no-break space and the Unicode space separators. A byte-order mark
# is not among them.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# A '(...)' group together with the white space right before it, e.g. ' (BDT)'.
_PAREN_GROUP = WHITESPACE_CLASS + r"*\([^)]*\)"
# A comma followed by an even number of double quotes lies outside quotes.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def col(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(c: Column) -> Column:
    """True for null, the empty string or an exact missing-value token."""
    return c.isNull() | c.isin("", *MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """Null where :func:`is_missing`, the value otherwise."""
    return F.when(~is_missing(c), c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (like Python's strip)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_header_expr(c: Column) -> Column:
    """The header renaming rule as a column expression.

    In order: drop each '(...)' group with the white space before it, strip,
    lowercase, each space to '_', each '&' to 'and'. Other punctuation stays.
    """
    lowered = F.lower(strip_space(F.regexp_replace(c, _PAREN_GROUP, "")))
    return F.replace(F.replace(lowered, F.lit(" "), F.lit("_")), F.lit("&"), F.lit("and"))


def split_header_fields(c: Column) -> Column:
    """Split a CSV header line at commas outside double quotes."""
    return F.split(c, _UNQUOTED_COMMA)


def unquote_field(c: Column) -> Column:
    """Remove the quotes around a quoted CSV field; '""' inside becomes one quote."""
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)
