"""Opt-in cleaning steps as table jobs: dates, names and numbers.

Each job lists the distinct raw values of the columns it cleans with their
cleaned form, so users can inspect a rule before applying it. ``distinct``
runs before the cleaning expression, so the expression is evaluated once per
distinct value rather than once per row. None of these steps changes the
default Silver output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.dates import day_first_date, iso_date_text
from pitchlake.functions.numbers import decimal_with_comma, whole_number
from pitchlake.functions.text import normalize_name

# Name columns of a Bronze match that the normalization step applies to.
NAME_COLUMNS = ("clubs.home", "clubs.away", "stadium", "coach.home", "coach.away")


def _labelled(bronze: DataFrame, columns) -> DataFrame:
    lanes = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    return bronze.select(F.inline(F.array(*lanes))).distinct()


def parse_day_first_dates(bronze: DataFrame) -> DataFrame:
    """Each distinct date text (NULL once) with its parsed date."""
    texts = bronze.select("date").distinct()
    return texts.select("date", day_first_date(F.col("date")).alias("match_date"))


def standardize_iso_dates(bronze: DataFrame, force_2000s: bool = False) -> DataFrame:
    """Each distinct date text with its ISO ``yyyy-MM-dd`` rewrite after trimming."""
    texts = bronze.select("date").distinct()
    return texts.select("date", iso_date_text(F.col("date"), force_2000s).alias("iso_date"))


def normalize_text_columns(bronze: DataFrame, columns=NAME_COLUMNS) -> DataFrame:
    """Each (column, distinct raw value) with its normalized form."""
    values = _labelled(bronze, columns)
    return values.select("column_name", "value", normalize_name(F.col("value")).alias("normalized"))


def coerce_integer_columns(bronze: DataFrame) -> DataFrame:
    """Scores and every card's shirt number, each distinct raw value with its integer."""
    scores = _labelled(bronze, ("goals.home", "goals.away"))
    card_lists = F.array(
        F.col("cards.home.yellow"), F.col("cards.home.red"), F.col("cards.away.yellow"), F.col("cards.away.red")
    )
    numbers = (
        bronze.select(F.explode(card_lists).alias("cards"))
        .select(F.explode("cards").alias("card"))
        .select(F.lit("card.number").alias("column_name"), F.col("card.number").alias("value"))
        .distinct()
    )
    values = scores.unionByName(numbers)
    return values.select("column_name", "value", whole_number(F.col("value")).alias("value_int"))


def coerce_decimal_columns(bronze: DataFrame) -> DataFrame:
    """Each distinct home or away statistic value with its number (comma as decimal point)."""
    values = (
        bronze.select(F.explode("stats").alias("s"))
        .select(F.explode(F.array(F.col("s.home"), F.col("s.away"))).alias("value"))
        .distinct()
    )
    return values.select("value", decimal_with_comma(F.col("value")).alias("value_num"))
