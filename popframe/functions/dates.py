"""Calendar helpers: ROC (Minguo) month codes and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popframe.schema import ROC_YEAR_OFFSET


def roc_month_end(file_name: Column | str) -> Column:
    """Month-end DATE of the ROC month ``YYYMM`` opening a file name.

    The first five characters must be digits: a three-digit ROC year
    (Gregorian year - 1911) and a month 01 .. 12.  Otherwise NULL, so a
    malformed name can be quarantined instead of stopping the load.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    head = F.substring(c, 1, 5)
    valid = head.rlike("^[0-9]{5}$")
    year = F.substring(head, 1, 3).try_cast("int") + F.lit(ROC_YEAR_OFFSET)
    month = F.substring(head, 4, 2).try_cast("int")
    ok = valid & month.between(1, 12)
    return F.when(ok, F.last_day(F.make_date(year, month, F.lit(1))))


def month_index(date: Column | str) -> Column:
    """Months since 2011-01: ``year * 12 + month - 24133`` (2011-01 is 0)."""
    c = F.col(date) if isinstance(date, str) else date
    return F.year(c) * 12 + F.month(c) - F.lit(24133)
