"""Numbers written as text: scores, shirt numbers and match statistics.

Spark runs with ANSI mode on, where a plain ``cast`` of bad text raises;
these helpers check the text's form first and use ``try_cast`` so a bad value
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions.text import strip_unicode_space

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def space_trimmed_int(c: Column, type_: str = "int") -> Column:
    """Integer from text with surrounding spaces ignored; NULL otherwise (``1.5`` too)."""
    t = F.trim(c)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_))


def whole_number(c: Column) -> Column:
    """Optionally signed decimal integer after removing any surrounding white space.

    ``'+3'`` is 3 and ``' 2 '`` is 2; ``''``, ``'1.5'``, ``'1_0'`` and values
    outside 64 bits are NULL.
    """
    t = strip_unicode_space(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def decimal_with_comma(c: Column) -> Column:
    """Statistic value read leniently: ``%`` removed and a comma taken as decimal point.

    ``'55,5%'`` is 55.5 and ``'60%'`` 60.0; ``'1.234,5'`` has two points after
    the replacement and is NULL, as are ``''`` and other text.
    """
    # translate maps ',' to '.' and, having no partner for '%', deletes it.
    t = strip_unicode_space(F.translate(c, ",%", "."))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def percent_stripped_number(c: Column) -> Column:
    """Statistic value as the season averages read it: every ``%`` removed, then a
    plain decimal number with ``.`` as the only decimal point. A decimal comma is
    not a number here, so ``'55,5%'`` is NULL.
    """
    t = F.trim(F.regexp_replace(c, "%", ""))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))
