"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and
one integer whose bit ``i`` is set when rule ``i`` fails. Policies are versioned
sets of rules, so a new policy, or what a policy would keep without one of its
rules, is a bitwise operation over the ledger and never a second pass over text.

Only SQL expressions are used. Words are runs of characters other than space and
``\\t \\n \\v \\f \\r``. A NULL text has no words; it and an empty text fail
``few_words``. Repeated rows and rows with equal texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Rule name -> failure condition over the measurements. The position is the rule's bit:
#: append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 16 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_chars": "100 * dup_line_chars > 30 * line_chars",
}

#: Policy version -> names of the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "short_words", "long_words", "symbols", "repeated_lines"),
    # One short line that occurs twice says little about a text of few lines, so characters count.
    "v2": ("few_words", "repeated_phrases", "short_words", "long_words", "symbols", "repeated_line_chars"),
}
NEWEST = "v2"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        )

    def repeated_starts(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        o,
                        lambda x, i: F.coalesce(x["h"] == F.get(o, i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window, three at most.
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    counted = bound(
        windows(words),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), bound(repeated_starts(h), covered)).otherwise(
            F.lit(0).cast("long")
        ),
    )
    return F.when(F.size(words) >= 4, counted).otherwise(F.lit(0).cast("long"))


def characters(texts: Column) -> Column:
    return F.length(F.array_join(texts, "")).cast("long")


def measurements(text: Column) -> Column:
    """One struct of counts for a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))

    def over_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            characters(words).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bound(
                lines,
                lambda kept: bound(
                    F.array_distinct(kept),
                    lambda distinct: F.struct(
                        F.size(kept).cast("long").alias("n"),
                        (F.size(kept) - F.size(distinct)).cast("long").alias("dup"),
                        characters(kept).alias("chars"),
                        (characters(kept) - characters(distinct)).alias("dup_chars"),
                    ),
                ),
            ).alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return bound(F.array_remove(F.split(text, WHITE_SPACE), ""), over_words)


def with_ledger(docs: DataFrame, text: str = "text", ledger: str = "quality") -> DataFrame:
    """Adds one struct column: the measurements and ``failed``, the bits of the failed rules.
    A column of that name is replaced; all others stay as they are."""
    raw = F.col("m")
    measured = F.struct(
        raw["n_words"].alias("n_words"),
        raw["word_chars"].alias("word_chars"),
        raw["n_symbols"].alias("n_symbols"),
        raw["lines"]["n"].alias("n_lines"),
        raw["lines"]["dup"].alias("n_dup_lines"),
        raw["n_repeat_words"].alias("n_repeat_words"),
        raw["lines"]["chars"].alias("line_chars"),
        raw["lines"]["dup_chars"].alias("dup_line_chars"),
    )
    kept = [c for c in docs.columns if c != ledger]
    # The input rides in one struct, so none of its names can clash with ours.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), measurements(F.col(f"`{text}`")).alias("m"))
    rows = rows.select("row", measured.alias("m")).select("row", "m.*")
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "line_chars", "dup_line_chars")
    return rows.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        F.struct(*[F.col(n) for n in names], failed.alias("failed")).alias(ledger),
    )


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, ledger: str = "quality") -> Column:
    """Whether no rule of the policy failed."""
    return F.col(f"`{ledger}`")["failed"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_passing(docs: DataFrame, policy: str = NEWEST, text: str = "text") -> DataFrame:
    """The documents that the policy keeps, in their own columns."""
    name = "quality"
    while name in docs.columns:
        name += "_"
    return with_ledger(docs, text, name).where(passes(policy, name)).drop(name)


def ablations(ledgers: DataFrame, policy: str = NEWEST, ledger: str = "quality") -> DataFrame:
    """For each rule of a policy: documents it rejects, and those that only it rejects,
    which the policy would keep without it. One aggregate over the ledger."""
    names, mask = list(RULES), policy_mask(policy)
    failed = F.col(f"`{ledger}`")["failed"].bitwiseAND(F.lit(mask))
    rules = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                (failed.bitwiseAND(F.lit(1 << names.index(rule))) != 0).cast("long").alias("hit"),
                (failed == F.lit(1 << names.index(rule))).cast("long").alias("alone"),
            )
            for rule in POLICIES[policy]
        ]
    )
    return (
        ledgers.select(F.inline(rules))
        .groupBy("rule")
        .agg(F.sum("hit").alias("n_rejected"), F.sum("alone").alias("n_rejected_alone"))
    )
