"""Quality rules: repetition and length first, then how far a text's make-up is from that of its language.

Everything here is built-in column expressions, evaluated row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.shared import BLANK, let, stored, texts_of, words_of

#: Characters of these classes are counted; what is in none of them is the last class.
CHARACTER_CLASSES = ("a-z", "A-Z", "0-9", BLANK, r".,;:'\"!?()\-", r"#*$%&|<>=+_/\\@\[\]{}~^`", r"\x{C0}-\x{24F}")
#: Words learned for each language.
COMMON_PER_LANGUAGE = 25


def _without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[{characters}]+", "")).cast("long")


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text holds twice or more."""

    def covered(w: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        hashes = F.sort_array(F.transform(starts, window))
        twice = lambda s: F.exists(F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: a == b), lambda x: F.coalesce(x, F.lit(False)))
        placed = F.sort_array(F.transform(starts, lambda i: F.struct(window(i).alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda x, j: F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False)))
        places = let(placed, lambda s: F.sort_array(F.transform(again(s), lambda x: x["i"])))
        new = let(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(3), x - F.coalesce(F.get(p, k - 1), F.lit(-3)))))
        total = F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.when(let(hashes, twice), total).otherwise(F.lit(0).cast("long"))

    return F.when(F.size(words) > 3, let(words, covered)).otherwise(F.lit(0).cast("long"))


def common_words(docs: DataFrame, most: int = COMMON_PER_LANGUAGE) -> list[str]:
    """For each value of ``lang`` the ``most`` words that are in most of its texts, lower-cased; all together, sorted."""
    words = docs.where("lang is not null").select("lang", F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    best = words.groupBy("lang", "word").count().withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return sorted(r["word"] for r in best.select("word").distinct().collect())


def text_features(docs: DataFrame, words: list[str]) -> DataFrame:
    """Counts of words, symbols and repetition, and the histograms of character classes and of ``words``.

    The last bin of the second histogram counts all other words.
    """
    text = F.col("text")
    rows = texts_of(docs.withColumn("text", F.coalesce("text", F.lit("")))).select("doc_id", "text", words_of(text).alias("words"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    size = F.length(text).cast("long")
    classes = [size - _without(text, c) for c in CHARACTER_CLASSES]
    classes.append(_without(text, "".join(CHARACTER_CLASSES)))
    # Numbers compare faster than words.
    known = [F.xxhash64(F.lit(w)) for w in words]
    hashes = F.transform("words", lambda w: F.xxhash64(F.lower(w)))
    common = F.filter(hashes, lambda h: h.isin(*known)) if known else F.array().cast("array<long>")
    each = lambda found: F.transform(F.array(*known).cast("array<long>"), lambda h: (F.size(found) - F.size(F.array_remove(found, h))).cast("long"))
    counts = let(common, lambda found: F.concat(each(found), F.array((F.size("words") - F.size(found)).cast("long"))))
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _without(text, BLANK).alias("word_chars"),
        (size - _without(text, "#*$%&|<>")).alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.array(*classes).alias("classes"),
        counts.alias("common"),
    )


def _shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), lambda total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def language_references(features: DataFrame, langs: DataFrame, words: list[str]) -> DataFrame:
    """One row for each language of ``langs`` (``doc_id``, ``lang``): its texts' histograms, summed and as shares, and ``words``."""
    rows = features.join(langs.where("lang is not null"), "doc_id").select("lang", F.concat("classes", "common").alias("counts"))
    sums = rows.select("lang", F.posexplode("counts")).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
    counts = sums.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "n"))), lambda x: x["n"]).alias("counts"))
    k = len(CHARACTER_CLASSES) + 1
    shares = [_shares(F.slice("counts", 1, k)).alias("classes"), _shares(F.slice("counts", k + 1, len(words) + 1)).alias("common")]
    return counts.select("lang", *shares, F.array(*map(F.lit, words)).cast("array<string>").alias("words"))


def judge_quality(
    docs: DataFrame, references: DataFrame | None = None, max_class_distance: float = 0.27, max_word_distance: float = 0.32,
    min_words: int = 50, max_repeated: float = 0.5,
) -> DataFrame:
    """Judge every text by length, repetition and distance from the nearest language reference.

    ``references`` are those of ``language_references``; without them they,
    and the common words that they count, are learned from ``docs`` and its
    column ``lang``.  A text passes if there is one language from which its
    character classes are at most ``max_class_distance`` away and its common
    words, with a bin for all others, at most ``max_word_distance``.  A list
    of keywords fails, since it has hardly any common word.  Without any
    reference only length and repetition count.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``class_distance``, ``word_distance`` (both from the language that suits
    best; null where not measured).  A null or empty text fails.  One row for
    each row of ``docs``.
    """
    if references is None:
        words = common_words(docs)
        features = stored(text_features(docs, words), "quality-features")
        references = language_references(features, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang"), words)
    else:
        first = references.select("words").first()
        features = text_features(docs, first["words"] if first else [])
    known = references.agg(F.collect_list(F.struct("classes", "common")).alias("all")).scalar()
    own = F.struct(_shares(F.col("classes")).alias("classes"), _shares(F.col("common")).alias("common"))

    def away(text: Column, language: Column) -> Column:
        distances = F.struct(*(jensen_shannon(text[c], language[c]).alias(c) for c in ("classes", "common")))
        worst = lambda d: F.greatest(d["classes"] / max_class_distance, d["common"] / max_word_distance)
        return let(distances, lambda d: F.struct(worst(d).alias("worst"), d["classes"].alias("classes"), d["common"].alias("common")))

    nearest = let(own, lambda text: F.array_min(F.transform("known", lambda language: away(text, language))))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = features.withColumn("known", known).withColumns({"base_failed": failed, "nearest": F.when(F.col("n_words") >= min_words, nearest)})
    near = F.coalesce(F.col("nearest.worst") <= 1, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~failed & near).alias("kept"),
        F.col("nearest.classes").alias("class_distance"), F.col("nearest.common").alias("word_distance"),
    )
