"""Corpus and matching jobs over three made-up postings, with results worked out by hand.

With the resume there are four documents.  ``spark`` is in three of them and
``sql`` in two, so their weights are ln(5/4) and ln(5/3).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from jobscope.operators import salary as S
from jobscope.plans import corpus, io, matching

SPARK, SQL = math.log(5 / 4), math.log(5 / 3)
#: Posting 3 holds both words; its share of ``spark`` is its likeness to the resume.
BOTH = math.hypot(20 * SPARK, 30 * SQL)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    day = dt.datetime(2026, 3, 1)
    postings = [
        (1, "data engineer", "Builder", "Acme", "Alder, AA", "Spark " * 20, day),
        (2, "data engineer", "Keeper", "Acme", "Birch, BB", "SQL " * 40, day),
        (3, "analyst", "Reader", "Best", "Alder, AA 12345", "Spark " * 20 + "SQL " * 30, day),
        (4, "analyst", "Reader", "Best", "Alder, AA", "too short", day),
        (5, "nurse", None, "Best", "Alder, AA", "Spark " * 20, day),
        (6, "data engineer", "Builder", "Acme", "Alder, AA", "Spark " * 20, day),
    ]
    columns = "id long, job_query string, title string, company string, location string, description string, inserted_at timestamp"
    spark.createDataFrame(postings, columns).write.parquet(f"{folder}/job_postings.parquet")
    resumes = [("r1", "r1.txt", "Spark!"), ("r2", "r2.txt", "SQL")]
    spark.createDataFrame(resumes, "resume_id string, file_name string, text string").write.parquet(f"{folder}/resume_texts.parquet")
    return folder


def test_corpus_counts(spark, tables):
    assert corpus.count_postings(spark, tables).collect()[0].postings == 3
    assert sorted(r.job for r in corpus.distinct_jobs(spark, tables).collect()) == ["analyst", "data engineer"]
    assert corpus.count_job_kinds(spark, tables).collect()[0].kinds == 2


def test_resume_joins_the_corpus(spark, tables):
    rows = corpus.with_resume(spark, tables).collect()
    assert len(rows) == 4 and [r.desc_clean.strip() for r in rows if r.is_resume] == ["spark"]
    words = {None if r.is_resume else r.id: r.words for r in corpus.tokenize(spark, tables).collect()}
    assert words == {None: ["spark"], 1: ["spark"] * 20, 2: ["sql"] * 40, 3: ["spark"] * 20 + ["sql"] * 30}


def test_weights(spark, tables):
    idf = {r.term: (r.df, r.idf) for r in corpus.fit_idf(spark, tables).collect()}
    assert idf == {"spark": (3, pytest.approx(SPARK)), "sql": (2, pytest.approx(SQL))}

    def found(df):
        return {(None if r.is_resume else r.id, r.term): r.weight for r in df.collect()}

    assert found(corpus.tfidf(spark, tables)) == pytest.approx(
        {(None, "spark"): SPARK, (1, "spark"): 20 * SPARK, (2, "sql"): 40 * SQL, (3, "spark"): 20 * SPARK, (3, "sql"): 30 * SQL}
    )
    assert found(corpus.l2_normalize(spark, tables)) == pytest.approx(
        {(None, "spark"): 1, (1, "spark"): 1, (2, "sql"): 1, (3, "spark"): 20 * SPARK / BOTH, (3, "sql"): 30 * SQL / BOTH}
    )
    likeness = {r.id: r.similarity for r in corpus.cosine_similarity(spark, tables).collect()}
    assert likeness == pytest.approx({1: 1, 3: 20 * SPARK / BOTH})


def test_rankings(spark, tables):
    third = round(20 * SPARK / BOTH, 6)
    scored = {r.id: (r.company, r.similarity) for r in matching.attach_postings(spark, tables).collect()}
    assert scored == {1: ("Acme", 1.0), 2: ("Acme", 0.0), 3: ("Best", third)}
    near = matching.matches_in_location(spark, tables, "Alder").collect()
    assert sorted((r.rank, r.id) for r in near) == [(1, 1), (2, 3)]
    same = matching.matches_for_job(spark, tables, "data engineer").collect()
    assert sorted((r.rank, r.id) for r in same) == [(1, 1), (3, 2)]
    assert [r.id for r in matching.query_matches(spark, tables).collect()] == [1, 3]


def test_report_has_three_sections(spark, tables):
    rows = matching.resume_match_report(spark, tables, prefix="Birch", job="analyst", k=2).collect()
    assert sorted((r.section, r["rank"], r.id) for r in rows) == [("job", 2, 3), ("location", 3, 2), ("top", 1, 1), ("top", 2, 3)]


@pytest.mark.parametrize("job", [matching.match_resumes, matching.match_resumes_hashed])
def test_every_resume_gets_its_best_postings(spark, tables, job):
    rows = job(spark, tables, k=1).collect()
    assert sorted((r.resume_id, r.id, r.similarity) for r in rows) == [("r1", 1, 1.0), ("r2", 2, 1.0)]


def test_saved_corpus_gives_the_same_matches(spark, tables):
    rows = io.match_saved_corpus(spark, tables).collect()
    assert sorted((r["rank"], r.id) for r in rows) == [(1, 1), (2, 3), (3, 2)]


def test_salaries_of_one_job(spark):
    facts = [("Nurse", "Alder, AA", 70000, "High"), ("Cook", "Alder, AA", 40000, "Low"), ("Nurse", None, 60000, None)]
    rows = S.salary_by_job(spark.createDataFrame(facts, "job string, loc string, salary_med int, demand string"), "Nurse").collect()
    assert {(r.location, r.salary_med) for r in rows} == {("Alder, AA", 70000), (None, 60000)}
