"""I-Match fingerprints: hashes of a document's terms of middling rarity.

Terms whose inverse document frequency lies in a band form the lexicon.  A
fingerprint has one hash for each of several randomised subsets of the
lexicon: that of the document's distinct terms in the subset, sorted.  Small
edits leave most hashes alone, since most subsets miss the edited terms.
Subsets of three densities serve short and long documents.

Everything here is built-in column expressions and aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.shared import let, texts_of, words_of

_BUCKETS = 4096
#: Of each density: one term in so many, and the number of subsets.
_DENSITIES = ((8, 12), (64, 12), (512, 12))


def terms_of(text: Column) -> Column:
    """Hashes of a text's distinct lower-cased words."""
    return F.transform(F.array_distinct(words_of(F.lower(text))), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, min_idf: float = 2.5, max_idf: float = 6.0) -> DataFrame:
    """One row: the terms whose inverse document frequency ln(N / df) is in the band, in buckets by hash.

    A term of the band is in at least ``exp(-max_idf)`` of the N documents,
    so there are at most ``exp(max_idf)`` times as many terms as a document
    has on average, however large the corpus: some 400 times with the
    default.  The row is small enough to go to every task.
    """
    rows = texts_of(docs)
    n = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = rows.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    band = counts.where((F.col("df") >= n * math.exp(-max_idf)) & (F.col("df") <= n * math.exp(-min_idf)))
    buckets = band.groupBy(F.pmod("term", F.lit(_BUCKETS)).alias("bucket")).agg(F.collect_list("term").alias("terms"))
    by_bucket = buckets.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias("m"))
    full = F.transform(F.sequence(F.lit(0), F.lit(_BUCKETS - 1)), lambda i: F.coalesce(F.element_at("m", i.cast("long")), F.array().cast("array<long>")))
    return by_bucket.select(full.alias("lexicon"))


def subset_hashes(text: Column, known: Column) -> Column:
    """The fingerprint as an array: for each subset the hash of its sorted terms, null where it has none.

    A last hash, of all terms in the lexicon or else of all words, tells
    apart texts without a term in any subset.
    """
    terms = terms_of(text)
    inside = lambda all_: let(known, lambda lex: F.filter(all_, lambda t: F.array_contains(F.get(lex, F.pmod(t, F.lit(_BUCKETS)).cast("int")), t)))

    def chosen(one_in: int, shift: int):
        return lambda t: F.shiftrightunsigned(t, shift).bitwiseAND(F.lit(one_in - 1)) == 0

    def parts(own: Column) -> Column:
        subsets = []
        for one_in, number in _DENSITIES:
            for i in range(number):
                subsets.append(let(F.filter(own, chosen(one_in, 12 + 3 * i)), lambda s: F.when(F.size(s) > 0, F.xxhash64(s))))
        return F.array(*subsets)

    whole = lambda all_: let(F.sort_array(inside(all_)), lambda own: F.concat(parts(own), F.array(F.when(F.size(own) > 0, F.xxhash64(own)).otherwise(F.xxhash64(F.sort_array(all_))))))
    return let(terms, whole)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1: of the subsets with a term in either document, the part with equal hashes.

    Each density counts by itself and the best one is taken, if at least
    three of its subsets have terms.  Equal last hashes mean 1.
    """
    at, shares = 1, []
    for _, number in _DENSITIES:
        pairs = F.zip_with(F.slice(a, at, number), F.slice(b, at, number), lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False)).cast("double")))
        shares.append(let(F.filter(pairs, lambda x: x.isNotNull()), lambda p: F.when(F.size(p) >= 3, F.aggregate(p, F.lit(0.0), lambda s, x: s + x) / F.size(p))))
        at += number
    return F.when(F.element_at(a, -1) == F.element_at(b, -1), F.lit(1.0)).otherwise(F.coalesce(F.greatest(*shares), F.lit(0.0)))


def fingerprint_text(hashes: Column) -> Column:
    """A fingerprint as text: the hashes in hexadecimal, ``-`` between them, nothing for an empty subset."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit(""))), "-")


def fingerprint(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``hashes`` and ``fingerprint`` of every row; equal texts have equal fingerprints.

    ``known`` is the row of ``lexicon``, by default that of ``docs``.  A null
    text counts as empty.
    """
    known = lexicon(docs) if known is None else known
    rows = texts_of(docs).withColumn("lexicon", known.scalar())
    return rows.select("doc_id", "text", subset_hashes(F.col("text"), F.col("lexicon")).alias("hashes")).withColumn("fingerprint", fingerprint_text(F.col("hashes")))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``; the smallest gets those of the largest.

    Rows are dealt to ranges of ``doc_id``, as many as the session has shuffle
    partitions; each range also gets a copy of the row that follows it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    bucket = F.size(F.filter(F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>"), lambda c: c < F.col("doc_id")))
    tops = sorted(tuple(r) for r in rows.where("doc_id is not null").groupBy(bucket.alias("b")).agg(F.max("doc_id")).collect())
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    guest = F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in above.items() for x in pair)), F.col("doc_id")).cast("int") if above else F.lit(None).cast("int")
    places = F.array(F.struct(bucket.alias("range_"), F.lit(False).alias("guest_")), F.struct(guest.alias("range_"), F.lit(True).alias("guest_")))
    dealt = rows.withColumn("place_", F.explode(F.filter(places, lambda p: p["range_"].isNotNull()))).select("*", "place_.*").drop("place_")
    order = Window.partitionBy("range_").orderBy("guest_", F.desc("doc_id"))
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("not guest_").drop("range_", "guest_")
