"""Text cleaning for postings and resumes, as Column expressions.

The same cleaning is applied to posting descriptions and to resumes so that
both share one vocabulary.  Every function is built from Spark's built-in
string, regex and higher-order array functions: it runs inside the JVM and
needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: each becomes one space.  There are 21.
SEPARATORS = '#+_/(){}!^?<>"*[]|@,;'
_SEPARATOR = "[" + "".join("\\" + c for c in SEPARATORS if c != "_") + "_]"

# Stop words dropped after cleaning.
DEFAULT_STOPWORDS = ("the", "and", "of", "in", "it")

# Unicode white space (tabs, line breaks, no-break spaces and the like).
_WHITE_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Lower-case by Unicode rules; other characters are left as they are."""
    return F.lower(_col(c).cast("string"))


def space_separators(c: Column | str) -> Column:
    """Replace each of the 21 separator characters by one space."""
    return F.regexp_replace(_col(c), _SEPARATOR, " ")


def strip_symbols(c: Column | str) -> Column:
    """Delete every character other than a-z, 0-9, space, '#', '+' and '_'.

    Deleted characters are not replaced, so their neighbours fuse.
    """
    return F.regexp_replace(_col(c), r"[^a-z0-9 #+_]", "")


def strip_digits(c: Column | str) -> Column:
    """Delete every Unicode decimal digit, also inside words."""
    return F.regexp_replace(_col(c), r"\p{Nd}", "")


def _drop_words(spaced: Column, stop: list[str]) -> Column:
    """Remove stop words from single-space separated text, keeping the rest.

    A stop word is removed together with the space before it, so no double
    spaces arise; only a removed first word can leave one leading space.
    Whole-string regular expressions keep this inside generated code rather
    than a per-word lambda.
    """
    if not stop:
        return spaced
    alternatives = "|".join("\\Q" + w + "\\E" for w in stop)
    dropped = F.regexp_replace(spaced, f"(^| )(?:{alternatives})(?= |$)", "")
    return F.ltrim(dropped)


def remove_stopwords(c: Column | str, stopwords: Iterable[str] | None = None) -> Column:
    """Split on runs of Unicode white space, drop stop words, join with one space.

    Matching is exact and case-sensitive; order and repeats are kept, and
    leading and trailing white space disappears.
    """
    stop = list(DEFAULT_STOPWORDS if stopwords is None else stopwords)
    spaced = F.trim(F.regexp_replace(_col(c), _WHITE_SPACE_RUN, " "))
    return _drop_words(spaced, stop)


def clean_text(c: Column | str, stopwords: Iterable[str] | None = None) -> Column:
    """Full cleaning: fold case, space separators, keep a-z, drop stop words.

    After the separators are spaced, deleting symbols and deleting digits
    together leave exactly the characters a-z and space, so they fuse into
    one regular expression.  It lists the letters, as Java looks up listed
    characters faster than ranges.  The result holds words of a-z joined by
    single spaces.  NULL stays NULL.
    """
    letters = F.regexp_replace(space_separators(fold_case(c)), f"[^{ascii_lowercase} ]", "")
    dropped = ["", *(DEFAULT_STOPWORDS if stopwords is None else stopwords)]
    return F.array_join(F.filter(F.split(letters, " "), lambda word: ~word.isin(dropped)), " ")


def tokens(c: Column | str) -> Column:
    """Split clean text on spaces, dropping empty pieces (``''`` gives ``[]``)."""
    return F.array_remove(F.split(_col(c), " "), "")
