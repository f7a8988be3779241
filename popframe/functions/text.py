"""Text handling for raw CSV lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab .. carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# the ideographic space U+3000 used in padded East Asian tables.
WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BOM = "\ufeff"

# One CSV field after its comma: any run of quoted segments (which may hold
# commas) and characters other than comma.  A lone unbalanced quote is kept as
# an ordinary character.  The possessive quantifiers keep the matcher from
# recursing, so a field may have any length.
_FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++|")*+)'


def strip_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (U+3000 included)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_line(col: Column | str) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    unmarked = F.when(F.startswith(c, F.lit(BOM)), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    return F.when(F.endswith(unmarked, F.lit("\r")), F.left(unmarked, F.length(unmarked) - 1)).otherwise(unmarked)


def split_csv_fields(col: Column | str) -> Column:
    """Split a CSV line on commas outside double quotes and drop the quotes.

    Returns ARRAY<STRING>; an empty line gives one empty field, as in CSV.
    Lines without quotes, most of them, need no regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    # With a comma in front, the first field is matched like every other one.
    fields = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), 1)
    unquoted = F.transform(fields, lambda f: F.replace(f, F.lit('"'), F.lit("")))
    return F.when(F.contains(c, F.lit('"')), unquoted).otherwise(F.split(c, ","))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)
