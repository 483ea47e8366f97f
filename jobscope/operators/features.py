"""TF-IDF features in long form: one row per (document, term).

Terms are exact words, or feature-hashing buckets where a number of features
is given.

Per-document term counts are computed inside each row from the sorted word
array, so counting needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import tokens


def term_counts(words: Column) -> Column:
    """``array<struct<term, tf>>``: the distinct terms of a word array and counts.

    The array is sorted and cut into runs of equal words; a run's length is
    the term's raw count.  Linear in the document after the sort, in the JVM,
    and with no shuffle because a document never leaves its row.
    """

    def runs(s: Column) -> Column:
        # Outside the array F.get gives NULL, so its end counts as a start too.
        starts = F.filter(F.sequence(F.lit(0), F.size(s)), lambda i: ~F.get(s, i).eqNullSafe(F.get(s, i - 1)))

        def pairs(st: Column) -> Column:
            counted = F.transform(
                st,
                lambda p, j: F.struct(F.get(s, p).alias("term"), (F.get(st, j + 1) - p).cast("bigint").alias("tf")),
            )
            return F.slice(counted, F.lit(1), F.greatest(F.size(st) - 1, F.lit(0)))

        return F.element_at(F.transform(F.array(starts), pairs), 1)

    some = F.coalesce(words, F.array().cast("array<string>"))
    return F.element_at(F.transform(F.array(F.sort_array(some)), runs), 1)


def document_terms(
    docs: DataFrame, text_col: str = "desc_clean", keep: tuple[str, ...] = ("id",), num_features: int | None = None
) -> DataFrame:
    """Per document, its distinct terms and raw counts as one array column.

    Output: ``keep`` columns plus ``terms array<struct<term, tf>>``.  With
    ``num_features`` a term is the bucket (int) that ``HashingTF`` gives its
    word, and words that share a bucket are counted together.
    """
    if num_features is None:
        return docs.select(*keep, term_counts(tokens(text_col)).alias("terms"))
    words = docs.select(*keep, F.coalesce(tokens(text_col), F.array().cast("array<string>")).alias("_words"))
    hashed = HashingTF(numFeatures=num_features, inputCol="_words", outputCol="_vector").transform(words)
    vector = F.unwrap_udt("_vector")
    pairs = F.zip_with(
        vector["indices"], vector["values"], lambda i, n: F.struct(i.alias("term"), n.cast("bigint").alias("tf"))
    )
    return hashed.select(*keep, pairs.alias("terms"))


def explode_terms(doc_terms: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Long form of :func:`document_terms`: one row per (document, term)."""
    return doc_terms.select(*keep, F.inline("terms"))


def term_frequencies(docs: DataFrame, text_col: str = "desc_clean", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per document and distinct term: ``keep`` columns, term, tf."""
    return explode_terms(document_terms(docs, text_col, keep), keep)


def fit_idf(tf: DataFrame, num_docs: int | Column) -> DataFrame:
    """Document frequency and smoothed IDF per term: ``term, df, idf``.

    ``idf = ln((num_docs + 1) / (df + 1))``, as Spark ML's ``IDF``; there is
    no minimum frequency.  The count is partial on the map side, so a term
    found in every document moves once per task, not once per document.
    """
    m = num_docs if isinstance(num_docs, Column) else F.lit(int(num_docs))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", "df", F.log((m + 1).cast("double") / (F.col("df") + 1)).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Weight each raw count by its term's IDF: ``keep`` columns, term, weight.

    The IDF side has one row per term.  At run time AQE broadcasts it when it
    is small and otherwise splits the partitions of very common terms.
    """
    return tf.join(idf.select("term", "idf"), "term").select(
        *keep, "term", (F.col("tf") * F.col("idf")).alias("weight")
    )


def l2_normalize(weights: DataFrame, doc_cols: tuple[str, ...] = ("id",)) -> DataFrame:
    """Scale each document's weights to unit Euclidean length.

    A document whose norm is 0 keeps weight 0 on every term.  The window is
    partitioned by document, so each window holds one document's terms.
    """
    w = Window.partitionBy(*doc_cols)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w))
    return weights.select(
        *doc_cols, "term",
        F.when(norm > 0, F.col("weight") / norm).otherwise(F.lit(0.0)).alias("weight"),
    )


def cosine_similarity(resume_unit: DataFrame, posting_unit: DataFrame) -> DataFrame:
    """Dot product of one resume's unit vector with each posting's: ``id, similarity``.

    ``resume_unit`` (``term, weight``) is one document, a few hundred terms,
    so it is broadcast; postings sharing no term give no row.
    """
    r = resume_unit.select("term", F.col("weight").alias("_rw"))
    return posting_unit.join(F.broadcast(r), "term").groupBy("id").agg(
        F.sum(F.col("weight") * F.col("_rw")).alias("similarity")
    )


def smoothed_idf(n_postings: Column, df: Column, extra: int = 1) -> Column:
    """``ln((N + 2) / (df + extra))``: IDF over N postings plus one resume."""
    return F.log((n_postings + 2).cast("double") / (df + extra))
