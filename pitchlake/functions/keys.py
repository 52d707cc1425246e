"""Deterministic surrogate keys (lower-case hex MD5) for matches, clubs, stadiums and players,
and digests that tell whole rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repeated rows up to which their digests are broadcast.
BROADCAST_ROWS = 1_000_000


def match_id(season: Column, round_: Column, home: Column, away: Column, match_date: Column) -> Column:
    """MD5 of season, round, home, away and the ISO date joined by ``_``; NULL parts are left out."""
    return F.md5(
        F.concat_ws(
            "_",
            season.cast("string"),
            round_.cast("string"),
            home,
            away,
            F.date_format(match_date, "yyyy-MM-dd"),
        )
    )


def name_key(c: Column) -> Column:
    """MD5 of the space-trimmed, upper-cased name; NULL for a NULL name.

    Ids are derived from a cleaned name while rows keep the raw spelling, so
    ``Alfa`` and ``ALFA`` are two rows sharing one id.
    """
    return F.md5(F.upper(F.trim(c)))


def player_key(player: Column, club: Column) -> Column:
    """MD5 of ``PLAYER_CLUB`` over trimmed upper-case parts; a NULL club is left out."""
    return F.md5(F.concat_ws("_", F.upper(F.trim(player)), F.upper(F.trim(club))))


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 (32 bytes) of all values of a row; equal rows have equal digests, whatever the order of a map."""
    maps = [f.name for f in rows.schema.fields if f.dataType.typeName() == "map"]
    values = [F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in rows.columns]
    # JSON keeps only milliseconds by default.
    text = F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(text, 256))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each different row once, for wide rows of which few are repeated: the others stay where they are.

    Counts the repeated rows first, by their digests."""
    marked = rows.withColumn("_digest", row_digest(rows))
    repeated = marked.groupBy("_digest").count().where("count > 1").select("_digest")
    if repeated.count() > BROADCAST_ROWS:
        return marked.dropDuplicates(["_digest"]).drop("_digest")
    repeated = F.broadcast(repeated)
    single = marked.join(repeated, "_digest", "left_anti")
    return single.union(marked.join(repeated, "_digest", "left_semi").dropDuplicates(["_digest"]).select(single.columns)).drop("_digest")
