"""Season documents: whole JSON files of ``round label -> [match, ...]`` into Bronze rows.

Parsing runs in the executors. A document is read once, each top-level entry into a
VARIANT of its own, so a document can be larger than a VARIANT may be. Only valid JSON
counts (no single quotes, no bare ``NaN``); where an object repeats a name, the last
value counts. A field of the wrong shape becomes NULL instead of failing the job. The
shape repair mirrors what the feed needs:

* ``clubs``, ``goals``, ``coach``, ``formation`` that are not objects become
  ``{home: "", away: ""}``; objects are kept, so a missing key stays NULL;
* ``cards`` that is not an object gets two NULL sides, and a side of the
  wrong shape is NULL;
* ``goalsPlayer.home``/``away`` and ``stats`` that are not arrays become ``[]``;
* fields without a column of their own are kept in ``other_fields``: name and JSON text, by name.

One document is one row, so a single document is read by one task; very large
inputs should be delivered as JSON Lines (see :mod:`pitchlake.sources.jsonl`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchlake import schemas

# Season year: the first run of exactly four digits in the file's base name,
# e.g. 2024 in "liga-00002-2024.json" (longer digit runs are not years).
SEASON_PATTERN = r"(?<![0-9])([0-9]{4})(?![0-9])"
# Round number: the first digit run of the round label ("7", "7a Rodada", "Rodada 7").
ROUND_PATTERN = r"([0-9]+)"

# Single quotes and bare NaN or Infinity are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

_PAIR = "struct<away:string,home:string>"
# Fields of a match object that have a Bronze column.
MATCH_FIELDS = (
    "cards", "clubs", "coach", "date", "formation", "goals", "goalsPlayer", "hour", "note", "stadium", "stats",
)


def _ddl(field: str) -> str:
    return schemas.BRONZE[field].dataType.simpleString()


def base_name(path: Column) -> Column:
    """File name without its folders."""
    return F.regexp_extract(path, r"([^/\\]+)$", 1)


def season_of(file_name: Column) -> Column:
    """Season year from a file name; raises when the name holds no four-digit year."""
    year = F.regexp_extract(file_name, SEASON_PATTERN, 1)
    return F.when(year != "", year.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("no season year in file name: "), file_name)).cast("bigint")
    )


def round_of(label: Column) -> Column:
    """Round number from a round label; raises when the label holds no digit."""
    digits = F.regexp_extract(label, ROUND_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("no round number in label: "), label)).cast("bigint")
    )


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _pair_or_blank(v: Column, field: str) -> Column:
    blank = F.struct(F.lit("").alias("away"), F.lit("").alias("home"))
    return F.coalesce(_get(v, f"$.{field}", _PAIR), blank)


def _list_or_empty(v: Column, path: str, type_: str) -> Column:
    return F.coalesce(_get(v, path, type_), F.array().cast(type_))


def season_document(body: Column) -> Column:
    """Label -> value of each top-level entry; NULL unless the body is exactly one JSON
    object. Of entries with equal labels the last counts. Use :func:`with_document`."""
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,variant>>", STRICT_JSON)

    def last_of_each_label(doc: Column) -> Column:
        labels = F.reverse(F.map_keys(doc))
        last = F.filter(F.map_entries(doc), lambda e, i: F.array_position(labels, e["key"]) == F.size(doc) - i)
        return F.map_from_entries(last)

    # The lambdas take the parsed value by name, so it is parsed once.
    single = F.filter(F.array(parsed), lambda d: F.size(d) == 1)
    return F.get(F.transform(single, lambda d: last_of_each_label(F.get(d, F.lit(0)))), F.lit(0))


def with_document(docs: DataFrame, *keep: str | Column, body: str = "body") -> DataFrame:
    """The kept columns and the parsed body as ``doc``.

    Spark refuses VARIANTs with repeated names by default. The feed has them, so this
    lets the session keep the last value, unless the session has a setting of its own."""
    if docs.sparkSession.conf.get(REPEATED_NAMES, None) is None:
        docs.sparkSession.conf.set(REPEATED_NAMES, True)
    return docs.select(*keep, season_document(F.col(body)).alias("doc"))


def elements(value: Column) -> Column:
    """The elements of an array value; NULL for other kinds."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>").isNotNull()


def document_entries(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per top-level entry of each parsable document: ``label`` and ``value``.

    Malformed documents and documents that are not JSON objects give no rows.
    """
    keep = [c for c in docs.columns if c != body]
    return with_document(docs, *keep, body=body).select(*keep, F.explode("doc").alias("label", "value"))


def round_labels(docs: DataFrame, body: str = "body", source_file: str = "_source_file") -> DataFrame:
    """Season and round of every round entry (an array-valued top-level entry) of each document."""
    entries = document_entries(docs, body).where(elements(F.col("value")).isNotNull())
    keep = [c for c in docs.columns if c != body]
    return entries.select(
        *keep,
        "label",
        season_of(F.col(source_file)).alias("season"),
        round_of(F.col("label")).alias("round"),
    )


def conform_match(m: Column) -> list[Column]:
    """The Bronze match columns read from one match object, shapes repaired."""
    scorers = ArrayType(schemas.SCORER).simpleString()
    cards_type = schemas.BRONZE["cards"].dataType
    no_cards = F.struct(
        F.lit(None).cast(cards_type["away"].dataType).alias("away"),
        F.lit(None).cast(cards_type["home"].dataType).alias("home"),
    )
    return [
        F.coalesce(_get(m, "$.cards", _ddl("cards")), no_cards).alias("cards"),
        _pair_or_blank(m, "clubs").alias("clubs"),
        _pair_or_blank(m, "coach").alias("coach"),
        _get(m, "$.date", "string").alias("date"),
        _pair_or_blank(m, "formation").alias("formation"),
        _pair_or_blank(m, "goals").alias("goals"),
        F.struct(
            _list_or_empty(m, "$.goalsPlayer.away", scorers).alias("away"),
            _list_or_empty(m, "$.goalsPlayer.home", scorers).alias("home"),
        ).alias("goalsPlayer"),
        _get(m, "$.hour", "string").alias("hour"),
        _get(m, "$.note", "string").alias("note"),
        _get(m, "$.stadium", "string").alias("stadium"),
        _list_or_empty(m, "$.stats", _ddl("stats")).alias("stats"),
        F.array_sort(
            F.transform(
                F.filter(F.map_entries(m.try_cast("map<string,variant>")), lambda e: ~e["key"].isin(*MATCH_FIELDS)),
                lambda e: F.struct(e["key"].alias("name"), F.to_json(e["value"]).alias("value")),
            )
        ).alias("other_fields"),
    ]


def matches_from_documents(
    docs: DataFrame, body: str = "body", source_file: str = "_source_file", ingested: str = "_ingestion_date"
) -> DataFrame:
    """Bronze rows from season documents: one row per match object of every round.

    ``docs`` holds the document text, the file's base name and the ingestion
    time. Top-level entries that are not arrays (``meta``, ``atualizado``) are
    skipped, and so are array elements that are not objects.
    """
    entries = document_entries(docs.select(body, source_file, ingested), body)
    matches = entries.select(source_file, ingested, "label", F.explode(elements(F.col("value"))).alias("m")).where(
        is_object(F.col("m"))
    )
    out = matches.select(
        season_of(F.col(source_file)).alias("season"),
        round_of(F.col("label")).alias("round"),
        *conform_match(F.col("m")),
        F.col(source_file).alias("_source_file"),
        F.col(ingested).cast("timestamp").alias("_ingestion_date"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BRONZE.fields])


def read_season_documents(spark: SparkSession, raw_dir: str, glob: str = "*.json") -> DataFrame:
    """Every season file under ``raw_dir`` matching ``glob``, one row per file:
    ``body`` (whole text) and ``_source_file`` (base name)."""
    text = spark.read.option("wholetext", True).option("pathGlobFilter", glob).text(raw_dir)
    return text.select(F.col("value").alias("body"), F.col("_metadata.file_name").alias("_source_file"))


def ingest_season_files(spark: SparkSession, raw_dir: str, glob: str = "*.json") -> DataFrame:
    """Bronze rows from the season files in a folder, stamped with the ingestion time."""
    docs = read_season_documents(spark, raw_dir, glob).withColumn("_ingestion_date", F.current_timestamp())
    return matches_from_documents(docs)
