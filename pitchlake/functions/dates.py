"""Day-first date text (``13/04/24``, ``13/04/2024``, ``3/4/2024``) to dates.

The feed writes dates day first, with either a four-digit or a two-digit
year. Two-digit years follow the POSIX/Python ``%y`` pivot: 69-99 are
1969-1999 and 00-68 are 2000-2068. Spark's own ``yy`` pattern would read
``95`` as 2095, so the century is written into the text explicitly and the
text is parsed once with a four-digit year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions.text import strip_unicode_space

# Day and month of one or two digits, then a two- or four-digit year (not 0000).
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|(?!0000)[0-9]{4})$"

# First two-digit year that belongs to the 20th century (POSIX %y pivot).
TWO_DIGIT_PIVOT = "69"


def day_first_date(c: Column, force_2000s: bool = False) -> Column:
    """Parse day-first text to a DATE; anything else (spaces included) is NULL.

    ``force_2000s`` puts every two-digit year in the 2000s; four-digit years
    never move.
    """
    year = F.substring_index(c, "/", -1)
    if force_2000s:
        century = F.when(F.length(year) == 2, F.lit("20")).otherwise(F.lit(""))
    else:
        century = F.when(F.length(year) == 2, F.when(year >= TWO_DIGIT_PIVOT, "19").otherwise("20")).otherwise("")
    text = F.concat(F.substring_index(c, "/", 2), F.lit("/"), century, year)
    return F.when(c.rlike(DAY_FIRST), F.try_to_date(text, "d/M/yyyy"))


def iso_date_text(c: Column, force_2000s: bool = False) -> Column:
    """Trim any Unicode white space, parse as :func:`day_first_date`, write ``yyyy-MM-dd``."""
    return F.date_format(day_first_date(strip_unicode_space(c), force_2000s), "yyyy-MM-dd")
