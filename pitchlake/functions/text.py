"""Column expressions for names and free text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" in the raw feed once surrounding white space is
# removed: empty text, a dash and the spellings left by spreadsheet exports.
BLANK_MARKERS = ("", "-", "nan", "None", "null")


def is_blank(c: Column) -> Column:
    """True when the text is NULL or only spaces (ASCII spaces, as Spark's trim)."""
    return c.isNull() | (F.trim(c) == "")


def non_blank(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


# No code point above U+1FFFF is white space or has an ASCII compatibility
# decomposition, so the Unicode scans below stop there.
_LAST_FOLDING_CODE_POINT = 0x1FFFF

# Separators for the expansion table literal; control characters that never
# occur in an expansion.
_PAIR_SEP, _KEY_SEP = "\x01", "\x02"


@lru_cache(maxsize=1)
def unicode_spaces() -> str:
    """Every character Python's ``str.strip()`` removes, listed from the Unicode database.

    Spark's ``trim`` only removes the space character, so the full set is
    passed to ``btrim`` explicitly.
    """
    return "".join(chr(cp) for cp in range(_LAST_FOLDING_CODE_POINT + 1) if chr(cp).isspace())


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(c, F.lit(unicode_spaces()))


def _regex_escape(ch: str) -> str:
    cp = ord(ch)
    if cp < 0x10000:
        return f"\\x{{{cp:04X}}}"
    return f"\\x{{{cp:X}}}"


@lru_cache(maxsize=1)
def _ascii_folding_tables() -> tuple[str, str, dict[str, str]]:
    """Per-character ASCII result of compatibility decomposition (NFKD).

    NFKD works character by character (reordering only moves combining marks,
    which are non-ASCII and dropped anyway), so folding a string equals folding
    each character and concatenating. The tables are derived from the Unicode
    database: one-to-one characters go to ``translate``; characters that expand
    to several ASCII characters (ligatures, fractions, ...) go to a map.
    """
    src, dst, multi = [], [], {}
    for cp in range(0x80, _LAST_FOLDING_CODE_POINT + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(src), "".join(dst), multi


def fold_to_ascii(c: Column) -> Column:
    """NFKD-decompose and drop every non-ASCII character, JVM-side."""
    src, dst, multi = _ascii_folding_tables()
    out = F.translate(c, src, dst)
    # One string literal parsed into a map: a single constant in the plan
    # rather than hundreds of literal expressions.
    table = _PAIR_SEP.join(k + _KEY_SEP + v for k, v in multi.items())
    lookup = F.str_to_map(F.lit(table), F.lit(_PAIR_SEP), F.lit(_KEY_SEP))
    expanded = F.array_join(
        F.transform(F.split(out, ""), lambda ch: F.coalesce(F.element_at(lookup, ch), ch)), ""
    )
    # After translate, only characters that expand to several letters or fold
    # to nothing are left outside ASCII; the per-character path runs only for
    # the rare texts that still hold such characters.
    out = F.when(out.rlike("[^\\x00-\\x7F]"), F.regexp_replace(expanded, "[^\\x00-\\x7F]", "")).otherwise(out)
    return out


# ASCII characters that Python's ``str.split()`` / ``\s`` treat as white space.
ASCII_SPACE_CLASS = "[\\t\\n\\x0B\\x0C\\r\\x1C\\x1D\\x1E\\x1F ]"


def normalize_name(c: Column) -> Column:
    """Cleaned key for a name: the opt-in normalization step.

    In order: strip surrounding white space; blank markers become NULL;
    fold to ASCII via NFKD; collapse white-space runs to one space and trim;
    upper-case. The result may be the empty string.
    """
    stripped = strip_unicode_space(c)
    folded = fold_to_ascii(stripped)
    collapsed = F.regexp_replace(folded, ASCII_SPACE_CLASS + "+", " ")
    collapsed = F.btrim(collapsed, F.lit(" "))
    return F.when(stripped.isin(*BLANK_MARKERS), F.lit(None).cast("string")).otherwise(
        F.upper(collapsed)
    )
