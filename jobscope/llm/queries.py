"""The operators applied to a folder of tables: one function of ``(spark, tables_dir)`` for each job.

Tokenizer files are looked for in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.chosen_path import near_duplicates
from jobscope.llm.collocations import mine_phrases
from jobscope.llm.cover_tree import near_vectors
from jobscope.llm.fingerprints import fingerprint_text, lexicon, likeness, subset_hashes, with_next
from jobscope.llm.language import identify_languages, train_language_model
from jobscope.llm.line_index import drop_frequent_lines
from jobscope.llm.packing import pack_documents
from jobscope.llm.passages import drop_repeated_units
from jobscope.llm.pieces import decode_pieces, encode_pieces
from jobscope.llm.quality import judge_quality
from jobscope.llm.repeats import remove_repeats
from jobscope.llm.shared import texts_of
from jobscope.llm.toxicity import score_toxicity, train_toxicity_model
from jobscope.llm.vector_codes import encode_vectors, fit_codebooks, with_label_error
from jobscope.session import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Which of so many folds a document is in, by its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are long, varied and close enough to their language to keep."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and say how alike they are.

    The edited copy has its last third replaced by the start of the document
    with the next smaller ``doc_id``.
    """
    docs = read_table(spark, tables_dir, "documents")
    known = lexicon(docs)
    rows = texts_of(docs).withColumn("lexicon", known.scalar()).select("doc_id", "text", subset_hashes(F.col("text"), F.col("lexicon")).alias("hashes"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = with_next(rows, ["text", "hashes"]).select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "hashes", "next_hashes")
    rows = rows.withColumn("lexicon", known.scalar()).withColumn("edited_hashes", subset_hashes(F.col("edited"), F.col("lexicon")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("hashes")).alias("fingerprint"), fingerprint_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"), likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold."""
    kept = drop_frequent_lines(read_table(spark, tables_dir, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, train_language_model(docs, usable=_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "n_words", F.size("runs").alias("n_runs"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier one holds."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword pieces of every document, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents"), model).select("doc_id", "ids"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model that never saw the labels of a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, tables_dir, "labels"), usable=_fold(4) != 2)
    return score_toxicity(docs, model, threshold=0.3).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the sentences, lines and paragraphs that occurred earlier in the corpus."""
    kept = drop_repeated_units(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "text", "n_bytes", "n_removed", "removed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, similarity=0.85)


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four bytes, with what that loses, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    numbers = ",".join(str(x) for book in books.parts for x in book.ravel())
    coded = with_label_error(encode_vectors(vectors, books))
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
