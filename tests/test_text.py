"""Text cleaning: hand-derived cases and laws."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobscope.functions import text as T

# (input, clean output); stop words are the default five.
CLEAN_CASES = [
    ("The C++ and C# of .NET", "c c net"),
    ("TCP/IP, snake_case", "tcp ip snake case"),
    ("full-stack Node.js", "fullstack nodejs"),
    ("Python\r\nSQL\tSpark", "pythonsqlspark"),
    ("I2C in 3D, 2020", "ic d"),
    ("Don't", "dont"),
    ("Résumé", "rsum"),
    ("IT manager", "manager"),
    ("the 42", ""),
    ("", ""),
    ("the the and x it", "x"),
    ("a  the   b", "a b"),
    ("itself intheory", "itself intheory"),
]


def test_clean_cases(spark):
    df = spark.createDataFrame([(i,) for i, _ in CLEAN_CASES] + [(None,)], "t string")
    got = [r[0] for r in df.select(T.clean_text("t")).collect()]
    assert got == [o for _, o in CLEAN_CASES] + [None]


def test_single_steps(spark):
    df = spark.createDataFrame([("A-b C#+x_y (1) Ünïcode\xa0x\tI2C",)], "t string")
    row = df.select(
        T.fold_case("t").alias("f"), T.space_separators("t").alias("s"),
        T.strip_symbols("t").alias("y"), T.strip_digits("t").alias("d"),
    ).first()
    assert row.f == "a-b c#+x_y (1) ünïcode\xa0x\ti2c"
    assert row.s == "A-b C  x y  1  Ünïcode\xa0x\tI2C"
    assert row.y == "b #+x_y 1 ncodex2"
    assert row.d == "A-b C#+x_y () Ünïcode\xa0x\tIC"


def test_remove_stopwords_unicode_space(spark):
    df = spark.createDataFrame([("  the\xa0cat\tand\r\nit, The it  ",), ("",), ("\t ",)], "t string")
    got = [r[0] for r in df.select(T.remove_stopwords("t")).collect()]
    assert got == ["cat it, The", "", ""]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=60), min_size=1, max_size=40))
def test_clean_is_idempotent_and_plain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(T.clean_text("t").alias("c"))
    rows = once.select("c", T.clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert all(ch == " " or "a" <= ch <= "z" for ch in r.c)
        assert "  " not in r.c and not r.c.startswith(" ") and not r.c.endswith(" ")


def test_cleaning_reads_a_text_with_two_regular_expressions(spark):
    plan = spark.range(1).select(T.clean_text(F.col("id").cast("string")).alias("clean"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(") == 2
