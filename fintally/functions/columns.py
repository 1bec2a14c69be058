"""Native column expressions for cleaning and labelling financial data.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and never calls Python per row.
Parsers use the ``try_`` forms: with ANSI mode on, a plain cast or ``to_date``
would fail the whole job on one bad cell, while these jobs must turn bad cells
into NULL and decide what to do with them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# A numeral: optional minus sign, ASCII digits, optional fraction.
# \z is the very end; $ would also match before a final line break.
NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Two-digit years from this value up to 99 belong to the 1900s, the rest to
# the 2000s (the convention of C's strptime and Python's datetime).
CENTURY_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included).

    ``btrim`` with a character set is a plain scan from both ends, far
    cheaper than a regular expression over the whole cell.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn the empty result into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_numeral(c: Column | str) -> Column:
    """True when the text is a plain numeral; NULL input gives NULL."""
    return _col(c).rlike(NUMERAL_PATTERN)


def decimal_numeral(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse a plain numeral to a decimal rounded half up; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMERAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def integer_numeral(c: Column | str) -> Column:
    """Parse an optionally signed run of digits to an int; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def _pivot_century(d: Column) -> Column:
    """Spark reads two-digit years as 2000-2099; move 2069-2099 back to 1969-1999."""
    return F.when(F.year(d) >= 2000 + CENTURY_PIVOT, F.add_months(d, -1200)).otherwise(d)


def dmy_slash_date(c: Column | str) -> Column:
    """Parse ``d/m/yy`` (one or two digit day and month, two digit year).

    Years 69-99 mean 19xx and 00-68 mean 20xx. Any other shape, or a day that
    does not exist, gives NULL. The shape is checked first; the calendar check
    is Spark's strict date parser.
    """
    c = _col(c)
    ok = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$")
    return F.when(ok, _pivot_century(F.try_to_date(c, "d/M/yy")))


def dmy_month_name_date(c: Column | str) -> Column:
    """Parse ``d-Mon-yy`` with an English month abbreviation in any letter case."""
    c = _col(c)
    ok = c.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$")
    return F.when(ok, _pivot_century(F.try_to_date(c, "d-MMM-yy")))


def dmy_slash_shape_ok(c: Column | str) -> Column:
    """Shape-only check for ``dd/mm/yy``: exactly 2+2+2 ASCII digits.

    ``99/99/99`` passes and ``1/2/23`` fails; NULL is invalid (False).
    """
    return F.coalesce(_col(c).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"), F.lit(False))


def iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-mm-dd`` text; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def fiscal_year_label(d: Column | str) -> Column:
    """April-to-March year label: 2024-03-31 is 'FY 2023 - 2024'. NULL stays NULL."""
    y = F.year(F.add_months(_col(d), -3))
    return F.concat(F.lit("FY "), y.cast("string"), F.lit(" - "), (y + 1).cast("string"))


def full_name(last: Column | str, first: Column | str) -> Column:
    """Last name, one space, first name; NULL if either part is NULL."""
    return F.concat(_col(last), F.lit(" "), _col(first))


def holding_term(turnover: Column | str, holding_days: Column | str) -> Column:
    """'intra' if turnover > 0, else 'long' if held over 365 days, else 'short'.

    A NULL fails its test, so a lot with neither figure is 'short'.
    """
    t, d = _col(turnover), _col(holding_days)
    return (F.when(F.coalesce(t > 0, F.lit(False)), F.lit("intra"))
            .when(F.coalesce(d > 365, F.lit(False)), F.lit("long"))
            .otherwise(F.lit("short")))
