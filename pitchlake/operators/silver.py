"""Silver star: four flat facts and three dimensions built from Bronze matches.

Every fact is a narrow projection of Bronze (no shuffle). Nested lists are
unnested with ``inline``/``explode`` over one scan instead of a union of
per-side scans, and the match id and date are computed once per match row,
before unnesting, so home and away events carry their own match's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.dates import day_first_date
from pitchlake.functions.keys import match_id, name_key, player_key
from pitchlake.functions.numbers import space_trimmed_int
from pitchlake.functions.scoring import side_points
from pitchlake.functions.text import non_blank

HOME, AWAY = "HOME", "AWAY"
DRAW = "DRAW"
YELLOW, RED = "YELLOW", "RED"

MATCH_KEY_COLUMNS = ["match_id", "season", "round", "match_date"]


def stamp_lineage(df: DataFrame, stage: str) -> DataFrame:
    """Append the constant ``_stage`` label and the processing time ``_processed_date``."""
    return df.withColumns({"_stage": F.lit(stage), "_processed_date": F.current_timestamp()})


def keyed_matches(bronze: DataFrame, *extra: str) -> DataFrame:
    """Bronze rows with the parsed date and the match id, plus the listed Bronze columns."""
    dated = bronze.select(
        "season",
        "round",
        F.col("clubs.home").alias("home"),
        F.col("clubs.away").alias("away"),
        day_first_date(F.col("date")).alias("match_date"),
        *extra,
    )
    return dated.select(
        match_id(F.col("season"), F.col("round"), F.col("home"), F.col("away"), F.col("match_date")).alias(
            "match_id"
        ),
        "*",
    )


def fact_match(bronze: DataFrame, stamp: bool = True) -> DataFrame:
    """One typed row per Bronze match row; repeats stay, nothing is filtered.

    Scores are integers (NULL for ``''``, ``1.5`` or other text); ``winner`` is
    the winning club or ``DRAW``, also when a score is NULL, while ``is_draw``
    is NULL then.
    """
    m = keyed_matches(
        bronze,
        "hour",
        space_trimmed_int(F.col("goals.home")).alias("home_score"),
        space_trimmed_int(F.col("goals.away")).alias("away_score"),
        "stadium",
        F.col("coach.home").alias("home_coach"),
        F.col("coach.away").alias("away_coach"),
        F.col("formation.home").alias("home_formation"),
        F.col("formation.away").alias("away_formation"),
        "_source_file",
        "_ingestion_date",
    )
    hs, as_ = F.col("home_score"), F.col("away_score")
    out = m.select(
        "match_id",
        "season",
        "round",
        "match_date",
        "hour",
        "home",
        "away",
        "home_score",
        "away_score",
        F.when(hs > as_, F.col("home")).when(hs < as_, F.col("away")).otherwise(F.lit(DRAW)).alias("winner"),
        (hs == as_).alias("is_draw"),
        "stadium",
        "home_coach",
        "away_coach",
        "home_formation",
        "away_formation",
        "_source_file",
        "_ingestion_date",
    )
    return stamp_lineage(out, "silver_fact_match") if stamp else out


def fact_goal(bronze: DataFrame) -> DataFrame:
    """One row per goal minute listed for a scorer; blank players dropped, repeats kept."""
    m = keyed_matches(bronze, F.col("goalsPlayer.home").alias("gp_home"), F.col("goalsPlayer.away").alias("gp_away"))
    sides = m.select(
        *MATCH_KEY_COLUMNS,
        F.inline(
            F.array(
                F.struct(
                    F.col("home").alias("club"),
                    F.col("away").alias("opponent"),
                    F.lit(True).alias("is_home"),
                    F.col("gp_home").alias("scorers"),
                ),
                F.struct(
                    F.col("away").alias("club"),
                    F.col("home").alias("opponent"),
                    F.lit(False).alias("is_home"),
                    F.col("gp_away").alias("scorers"),
                ),
            )
        ),
    )
    scorers = sides.select(
        *MATCH_KEY_COLUMNS, "club", "opponent", "is_home", F.explode("scorers").alias("scorer")
    ).where(non_blank(F.col("scorer.player")))
    return scorers.select(
        *MATCH_KEY_COLUMNS,
        "club",
        "opponent",
        "is_home",
        F.col("scorer.player").alias("player"),
        F.explode("scorer.gols").alias("minute"),
    )


def fact_card(bronze: DataFrame) -> DataFrame:
    """One row per card: side x colour lists unnested; blank players dropped, repeats kept."""
    m = keyed_matches(bronze, F.col("cards").alias("cards"))

    def lane(side: str, colour: str) -> F.Column:
        home = side == HOME
        return F.struct(
            F.col("home" if home else "away").alias("club"),
            F.col("away" if home else "home").alias("opponent"),
            F.lit(home).alias("is_home"),
            F.lit(colour).alias("color"),
            F.col(f"cards.{'home' if home else 'away'}.{colour.lower()}").alias("cards"),
        )

    lanes = m.select(
        *MATCH_KEY_COLUMNS,
        F.inline(F.array(lane(HOME, YELLOW), lane(HOME, RED), lane(AWAY, YELLOW), lane(AWAY, RED))),
    )
    cards = lanes.select(
        *MATCH_KEY_COLUMNS, "club", "opponent", "is_home", "color", F.explode("cards").alias("card")
    ).where(non_blank(F.col("card.player")))
    return cards.select(
        *MATCH_KEY_COLUMNS,
        "club",
        "opponent",
        "is_home",
        F.col("card.player").alias("player"),
        "color",
        F.col("card.position").alias("position"),
        F.col("card.number").alias("shirt_number"),
        F.col("card.time").alias("minute"),
    )


def fact_stat(bronze: DataFrame) -> DataFrame:
    """One row per named statistic of a match, values kept as raw text."""
    m = keyed_matches(bronze, "stats")
    stats = m.select(*MATCH_KEY_COLUMNS, F.explode("stats").alias("s")).where(non_blank(F.col("s.stat")))
    return stats.select(
        *MATCH_KEY_COLUMNS,
        F.col("s.stat").alias("stat"),
        F.col("s.home").alias("home_value"),
        F.col("s.away").alias("away_value"),
    )


def dim_club(matches: DataFrame) -> DataFrame:
    """Distinct raw club names over home and away (NULL and blank kept), each with its id.

    ``matches`` needs ``home`` and ``away`` columns (a fact_match table).
    """
    names = matches.select(F.explode(F.array("home", "away")).alias("club")).distinct()
    return names.select("club", name_key(F.col("club")).alias("club_id"))


def dim_stadium(matches: DataFrame) -> DataFrame:
    """Distinct non-blank raw stadium names, each with its id."""
    names = matches.select("stadium").where(non_blank(F.col("stadium"))).distinct()
    return names.select("stadium", name_key(F.col("stadium")).alias("stadium_id"))


def dim_player(goals: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct (player, club) pairs seen among scorers or carded players, each with its id.

    A player who played for two clubs has two rows, one per club.
    """
    pairs = goals.select("player", "club").unionByName(cards.select("player", "club")).distinct()
    return pairs.select("player", "club", player_key(F.col("player"), F.col("club")).alias("player_id"))


def match_players() -> F.Column:
    """The players of a Bronze match who scored or were carded, once each: player, club and player id."""
    def of(side: str) -> F.Column:
        scorers = F.filter(f"goalsPlayer.{side}", lambda s: F.size(s["gols"]) > 0)
        lists = [scorers["player"], *[F.col(f"cards.{side}.{colour}.player") for colour in ("yellow", "red")]]
        names = F.filter(F.flatten(F.filter(F.array(*lists), lambda names: names.isNotNull())), non_blank)
        club = F.col(f"clubs.{side}")
        return F.transform(names, lambda p: F.struct(p.alias("player"), club.alias("club"), player_key(p, club).alias("player_id")))

    return F.array_distinct(F.concat(of("home"), of("away")))


def match_sides(matches: DataFrame, carry=("coach", "formation"), keep=()) -> DataFrame:
    """Two rows per fact_match row, one per side, with goals, points and result flags.

    This is the shared base of the league table, the home/away record, the
    coach record and the formation record. ``carry`` names the per-side
    attributes to keep (``coach``, ``formation``); leaving out what a report
    does not need keeps those columns out of the scan, since a generator's
    struct fields are not pruned by the optimizer. ``keep`` names columns of the
    match to keep on both sides.
    """
    def side(label: str) -> F.Column:
        home = label == HOME
        us, them = ("home", "away") if home else ("away", "home")
        fields = [
            F.lit(label).alias("side"),
            F.col(us).alias("club"),
            F.col(them).alias("opponent"),
        ]
        fields += [F.col(f"{us}_{attr}").alias(attr) for attr in carry]
        fields += [F.col(f"{us}_score").alias("goals_for"), F.col(f"{them}_score").alias("goals_against")]
        return F.struct(*fields)

    # The match date rides along when the input has it (a fact_match table does).
    dated = [*(["match_date"] if "match_date" in matches.columns else []), *keep]
    s = matches.select("match_id", "season", "round", *dated, F.inline(F.array(side(HOME), side(AWAY))))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return s.select(
        "match_id",
        "season",
        "round",
        *dated,
        "side",
        "club",
        "opponent",
        *carry,
        "goals_for",
        "goals_against",
        side_points(gf, ga).alias("points"),
        F.when(gf > ga, 1).otherwise(0).alias("win"),
        F.when(gf == ga, 1).otherwise(0).alias("draw"),
        F.when(gf < ga, 1).otherwise(0).alias("loss"),
    )


MATCH_SIDES_COLUMNS = [
    "match_id", "season", "round", "side", "club", "opponent", "coach",
    "goals_for", "goals_against", "points", "win", "draw", "loss",
]
