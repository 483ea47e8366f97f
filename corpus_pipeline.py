"""The corpus pipeline: raw documents become packed training sequences in five stages.

Each stage works on the table that the stage before it left.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.chosen_path import near_duplicates
from jobscope.llm.language import UNDETERMINED, identify_languages, train_language_model
from jobscope.llm.line_index import drop_frequent_lines
from jobscope.llm.packing import pack_documents
from jobscope.llm.queries import tokenizer_file
from jobscope.llm.repeats import remove_repeats
from jobscope.llm.shared import stored
from jobscope.session import read_table


def _with_text(done: DataFrame, docs: DataFrame, text) -> DataFrame:
    """The rows in ``row`` with a new text and its length; a null text that stayed empty stays null."""
    new = {"text": F.when(F.col("row.text").isNull(), None).otherwise(text), "n_chars": F.length(text).cast("long")}
    return done.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those of which no language has two fifths of the words.

    Where no document names its language there is nothing to learn languages
    from; then only documents without a letter are dropped.
    """
    model = train_language_model(docs)
    found = identify_languages(docs, model, whole=True)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.4)
    return found.where(clear if model.languages else F.col("n_words") > 0).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold."""
    return _with_text(drop_frequent_lines(docs, min_docs=10, whole=True), docs, F.col("text"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows that share a ``doc_id`` count as one document."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a character that a cut would halve goes too."""
    return _with_text(remove_repeats(docs, whole=True, characters=True), docs, F.col("kept").cast("string"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identified),
    ("line de-duplication", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("repeated-string removal", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
