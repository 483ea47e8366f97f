"""Texts that are nearly the same, in groups: one job advertised again by other companies.

A text is the set of its word shingles.  Minwise hashes sort similar sets into
common buckets, and full sets confirm every link, so a group never holds a text
that doesn't belong there.  What can go missing is a link whose two texts share
no bucket or meet only others there.

The work follows the number of texts, also for an advert copied a million
times: equal texts count once, each text meets a few others of a bucket, and
those that hang together after a first round aren't compared again.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.components import connected_components
from jobscope.session import stored

#: Buckets for each text, and the minwise hashes that two texts must share in one.
BUCKETS, HASHES = 20, 4
#: Larger buckets are dealt to parts of about this size, so that no task holds a whole one.
PART_ROWS = 10_000


def shingles(words: Column, size: int) -> Column:
    """The distinct runs of ``size`` neighbouring words, hashed; none if there are fewer words."""
    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
    return F.when(F.size(words) >= size, F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - size), run))).otherwise(F.array().cast("array<bigint>"))


def candidate_pairs(sets: DataFrame, buckets: int = BUCKETS, hashes: int = HASHES, seed: int = 17) -> DataFrame:
    """Pairs ``a < b`` of ``sets`` (``id``, ``shingles``, none empty) worth comparing.

    Within a bucket each set meets the one with the smallest id and its two
    neighbours in a random order that differs from bucket to bucket.
    """
    vectors = HashingTF(numFeatures=1 << 30, binary=True, inputCol="shingles", outputCol="vector").transform(sets)
    hasher = MinHashLSH(inputCol="vector", outputCol="minwise", numHashTables=buckets * hashes, seed=seed).fit(vectors)
    names = F.array(*(F.xxhash64(F.lit(i), F.slice("minwise", 1 + i * hashes, hashes)) for i in range(buckets)))
    placed = stored(hasher.transform(vectors).select("id", F.explode(names).alias("bucket")), "buckets")
    sizes = placed.groupBy("bucket").agg(F.count("id").alias("size"), F.min("id").alias("smallest")).where("size > 1")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / PART_ROWS))
    order = Window.partitionBy("bucket", "part").orderBy(F.xxhash64("bucket", "id"), "id")
    met = placed.join(sizes, "bucket").withColumn("part", part).withColumn(
        "other", F.array("smallest", F.lag("id", 1).over(order), F.lag("id", 2).over(order))
    )
    pairs = met.select("id", F.explode("other").alias("other")).where("id != other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets share at least ``similarity`` of all that either has."""
    side = lambda end: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total")
    )
    return both.where(1000 * F.col("shared") >= round(1000 * similarity) * (F.col("total") - F.col("shared"))).select("a", "b")


def similar_groups(texts: DataFrame, text: str, similarity: float = 0.7, words: int = 3) -> DataFrame:
    """``id`` and ``group_id`` of every row of ``texts`` that is in a group of two or more.

    ``texts`` has an ``id`` that is never null or repeated, and words with
    single spaces between them in the column ``text``.  Two rows are linked
    if the runs of ``words`` words that they share are at least ``similarity``
    of all that either has; a group is what hangs together by links found, and
    ``group_id`` its smallest id.  Texts that are null or have fewer than
    ``words`` words are in no group.
    """
    digest = F.unhex(F.sha2(F.col(text), 256)).alias("digest")
    # One set for equal texts, under their smallest id.
    distinct = texts.select("id", digest, F.split(text, " ").alias("words")).groupBy("digest").agg(F.min_by("words", "id").alias("words"), F.min("id").alias("id"))
    sets = stored(distinct.select("digest", "id", shingles(F.col("words"), words).alias("shingles")).where("size(shingles) > 0"), "shingle-sets")
    pairs = stored(candidate_pairs(sets.select("id", "shingles"), seed=17), "pairs")
    # Copies of one text mostly share their smallest partner, which joins them at once.
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(_confirmed(first, sets, similarity), "links")
    joined = connected_components(links)
    at = lambda end: joined.select(F.col("node").alias(end), F.col("component").alias(f"in_{end}"))
    apart = pairs.join(first, ["a", "b"], "left_anti").join(at("a"), "a", "left").join(at("b"), "b", "left")
    apart = apart.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")
    groups = connected_components(links.unionByName(_confirmed(apart, sets, similarity)))
    of = sets.select("digest", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("group_id"))
    members = stored(texts.select("id", digest).join(of, "digest").select("id", "group_id"), "members")
    return members.join(members.groupBy("group_id").count().where("count > 1").select("group_id"), "group_id").select("id", "group_id")


def cross_posted(corpus: DataFrame, similarity: float = 0.7, words: int = 3) -> DataFrame:
    """Postings of a clean corpus whose nearly equal texts stand under two or more companies.

    Columns: ``group_id``, ``id``, ``job``, ``title``, ``company``, ``location``.
    """
    groups = similar_groups(corpus, "desc_clean", similarity, words)
    rows = corpus.select("id", "job", "title", "company", "location").join(groups, "id")
    several = rows.groupBy("group_id").agg(F.min("company").alias("one"), F.max("company").alias("other")).where("one != other")
    return rows.join(several, "group_id").select("group_id", "id", "job", "title", "company", "location")
