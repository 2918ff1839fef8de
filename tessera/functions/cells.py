"""Typing of raw text cells with built-in Spark expressions only.

Every parser returns NULL for text it cannot read instead of raising, so the
load never fails on a bad cell; the bronze checks report the cells that must
stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas as S

# Unicode white space (the White_Space property): tabs, line breaks, spaces of every
# width, no-break spaces and the ideographic space. Trimmed from both ends of a cell.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A number in plain or exponent form, such as 25, 25.0, -49.00, .5 or 1.2345e+03.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Accepted date layouts, tried in order; a time of day is parsed and dropped.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yyyy H:mm:ss")

# A date in the first layout with nothing around it, which a cast reads several times faster than a layout does.
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Wide enough to hold any integer cell exactly before the range check.
_WIDE = T.DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bare(c: Column) -> Column:
    """Whether a cell plainly needs no trimming: it starts and ends with a visible ASCII character.

    Nearly all cells do, and two comparisons cost a fraction of a search for white space of every kind.
    """
    return c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")


def trimmed(c: Column | str) -> Column:
    """The cell without surrounding white space; NULL stays NULL."""
    c = _col(c)
    return F.when(_bare(c), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def strip_text(c: Column | str) -> Column:
    """Stripped text, with an empty result as NULL."""
    c = _col(c)
    return F.when(_bare(c), c).otherwise(F.nullif(F.btrim(c, F.lit(WHITE_SPACE)), F.lit("")))


def blank_to_null(c: Column | str) -> Column:
    """The cell exactly as given, or NULL when it is empty or only white space."""
    c = _col(c)
    return F.when(_bare(c) | (F.btrim(c, F.lit(WHITE_SPACE)) != ""), c)


def is_number(c: Column | str) -> Column:
    return F.regexp_like(trimmed(c), F.lit(NUMBER))


def parse_date(c: Column | str) -> Column:
    """The three layouts use different separators, so each cell is parsed once."""
    t = trimmed(c)
    iso, us, us_time = DATE_FORMATS

    def parse(fmt: str) -> Column:
        return F.to_date(F.try_to_timestamp(t, F.lit(fmt)))

    plain = F.when(F.regexp_like(_col(c), F.lit(_ISO_DATE)), _col(c).try_cast(T.DateType()))
    return plain.when(t.contains("-"), parse(iso)).when(t.contains(":"), parse(us_time)).otherwise(parse(us))


def parse_decimal(c: Column | str, dtype: T.DecimalType) -> Column:
    """Rounded half up to the type's scale; NULL when unreadable or too large.

    Spark's text-to-decimal cast accepts exactly plain and exponent forms.
    """
    return trimmed(c).try_cast(dtype)


def wide_number(c: Column | str) -> Column:
    return trimmed(c).try_cast(_WIDE)


def parse_int(c: Column | str) -> Column:
    """Whole numbers in plain or exponent form (34.0 is 34); anything else is NULL."""
    d = wide_number(c)
    return F.when(d == F.floor(d), d.try_cast(T.IntegerType()))


def parse_flag(c: Column | str) -> Column:
    """True for 1 as a number or 'true' in any case; otherwise false, never NULL."""
    t = trimmed(c)
    return F.coalesce((t.try_cast(_WIDE) == 1) | (F.lower(t) == "true"), F.lit(False))


def type_cell(column: S.Column, c: Column | str | None = None) -> Column:
    """Types one raw text cell by its column definition."""
    src = F.col(column.name) if c is None else _col(c)
    if column.kind == S.TEXT:
        out = blank_to_null(src)
    elif column.kind == S.DATE:
        out = parse_date(src)
    elif column.kind == S.INT:
        out = parse_int(src)
    elif column.kind == S.DECIMAL:
        out = parse_decimal(src, column.dtype)
    elif column.kind == S.FLAG:
        out = parse_flag(src)
    else:
        raise ValueError(column.kind)
    return out.cast(column.dtype).alias(column.name)
