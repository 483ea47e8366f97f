"""Salary facts, the city gazetteer and the data behind the salary charts.

Salary facts: ``job, loc, salary_med, demand`` (demand is a label).  The
gazetteer maps an exact ``"City, ST"`` location to ``lon, lat``.  The
gazetteer is a city list, small next to the facts; joins to it are left to
AQE, which broadcasts it at run time when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.keys import city_slug, demand_level, encode_demand, job_slug

# Labels in gazetteer text; a value is the rest of the line after the label.
NAME_LABEL = "Capital Name: "
LATITUDE_LABEL = "Capital Latitude: "
LONGITUDE_LABEL = "Capital Longitude: "

_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _values(text: Column, label: str) -> Column:
    raw = F.regexp_extract_all(text, F.lit(label.replace(" ", "[ ]") + "([^\\n]*)"), 1)
    return F.transform(raw, lambda v: F.regexp_replace(v, r"(?U)^\s+|\s+$", ""))


def _coordinate(v: Column) -> Column:
    return F.when(v.rlike(_DECIMAL), v.cast("double"))


def parse_gazetteer(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pull ``location, lon, lat`` out of labelled gazetteer documents.

    Within a document the i-th name pairs with the i-th latitude and
    longitude.  A document whose three counts differ yields nothing and is
    returned in the second frame (``doc_id, names, latitudes, longitudes``).
    A coordinate that is not a decimal number is NULL.  A repeated name keeps
    its last occurrence (largest doc_id, then position).
    """
    docs = texts.select(
        "doc_id",
        _values(F.col("text"), NAME_LABEL).alias("names"),
        _values(F.col("text"), LATITUDE_LABEL).alias("lats"),
        _values(F.col("text"), LONGITUDE_LABEL).alias("lons"),
    )
    consistent = (F.size("names") == F.size("lats")) & (F.size("names") == F.size("lons"))
    quarantined = docs.where(~consistent).select(
        "doc_id", F.size("names").alias("names"), F.size("lats").alias("latitudes"), F.size("lons").alias("longitudes")
    )
    entries = docs.where(consistent).select(
        "doc_id", F.posexplode(F.arrays_zip("names", "lats", "lons")).alias("pos", "e")
    )
    last = F.max_by(
        F.struct(_coordinate(F.col("e.lons")).alias("lon"), _coordinate(F.col("e.lats")).alias("lat")),
        F.struct("doc_id", "pos"),
    )
    parsed = entries.groupBy(F.col("e.names").alias("location")).agg(last.alias("c")).select(
        "location", "c.lon", "c.lat"
    )
    return parsed, quarantined


def merge_gazetteers(primary: DataFrame, secondary: DataFrame, with_source: bool = False) -> DataFrame:
    """Union in which the primary list wins on an exactly equal location."""
    p = primary.select("location", "lon", "lat")
    s = secondary.select("location", "lon", "lat").join(p.select("location"), "location", "left_anti")
    if with_source:
        p = p.withColumn("source", F.lit("primary"))
        s = s.withColumn("source", F.lit("parsed"))
    return p.unionByName(s)


def salary_facts(salaries: DataFrame) -> DataFrame:
    """Normalise a salary table to ``job, loc, salary_med, demand``."""
    loc = F.col("loc") if "loc" in salaries.columns else F.col("location")
    return salaries.select("job", loc.alias("loc"), F.col("salary_med").cast("int"), "demand")


def encode_salaries(salaries: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``demand_code``, the 1..5 level of the demand label."""
    coded = salary_facts(salaries).withColumn("demand_code", encode_demand("demand", strict))
    return coded.where(F.col("demand_code").isNotNull()) if strict else coded  # the filter makes a mere count fail too


def salary_stats(salaries: DataFrame, hourly_below: int = 1000) -> DataFrame:
    """Number of distinct facts and their lowest, highest and mean salary, per job and kind of pay.

    A fact is hourly pay when its salary is under ``hourly_below``.  Facts
    without a job or a salary are left out.
    """
    facts = salary_facts(salaries).where(F.col("job").isNotNull() & F.col("salary_med").isNotNull()).distinct()
    pay = F.col("salary_med")
    return facts.groupBy("job", (pay < hourly_below).alias("hourly")).agg(
        F.count(pay).alias("facts"), F.min(pay).alias("salary_min"), F.max(pay).alias("salary_max"),
        (F.sum(pay) / F.count(pay)).alias("salary_mean"),
    )


def salary_demand_relation(salaries: DataFrame) -> DataFrame:
    """Per job, the number of facts and the Pearson correlation between demand level and median salary.

    Repeated rows are one fact; rows without a job, a salary or one of the
    five demand labels are left out.  ``correlation`` is rounded to 6 decimals,
    and NULL where all levels or all salaries are equal.
    """
    level, pay = demand_level("demand").alias("level"), F.col("salary_med").alias("pay")
    facts = salaries.select("job", "loc", "salary_med", "demand").distinct().select("job", level, pay).dropna()
    spread = F.stddev_pop("level") * F.stddev_pop("pay")
    relation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop("level", "pay") / F.nullif(spread, F.lit(0.0))))
    varied = (F.min("level") < F.max("level")) & (F.min("pay") < F.max("pay"))
    return facts.groupBy("job").agg(F.count(F.lit(1)).alias("facts"), F.when(varied, F.round(relation, 6)).alias("correlation"))


def postings_by_city(corpus: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Postings per city, with the coordinates of the gazetteer's entry of exactly that name.

    The city is the posting's location without outer white space and without
    what follows the state (a ZIP code, ``(+2 others)``).
    """
    trimmed = F.regexp_replace("location", r"(?U)^\s+|\s+$", "")
    city = F.regexp_replace(trimmed, r"(?s)^(.*?, [A-Z]{2})(?: .*)?$", "$1")
    counts = corpus.groupBy(city.alias("location")).agg(F.count(F.lit(1)).alias("postings"))
    return geocode(counts, gazetteer, loc_col="location")


def salary_by_job(salaries: DataFrame, job: str) -> DataFrame:
    """One job's facts across cities: ``job, location, salary_med, demand``."""
    return salary_facts(salaries).where(F.col("job") == F.lit(job)).select(
        "job", F.col("loc").alias("location"), "salary_med", "demand"
    )


def salary_by_location(salaries: DataFrame, location: str) -> DataFrame:
    """One city's facts across jobs: ``location, job, salary_med, demand``."""
    return salary_facts(salaries).where(F.col("loc") == F.lit(location)).select(
        F.col("loc").alias("location"), "job", "salary_med", "demand"
    )


def geocode(facts: DataFrame, gazetteer: DataFrame, strict: bool = False, loc_col: str = "loc") -> DataFrame:
    """Add ``lon, lat`` by exact location lookup; NULL when unknown.

    With ``strict`` the query fails on the first location missing from the
    gazetteer (a NULL location included).
    """
    g = gazetteer.select(F.col("location").alias("_gloc"), "lon", "lat", F.lit(True).alias("_found"))
    joined = facts.join(g, facts[loc_col] == g["_gloc"], "left")
    if strict:
        joined = joined.withColumn(
            "_found",
            F.when(F.col("_found"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("location not in gazetteer: "), F.coalesce(F.col(loc_col), F.lit("NULL"))))
            ),
        ).where(F.col("_found"))
    return joined.select(*facts.columns, "lon", "lat")


def salary_density(
    salaries: DataFrame, gazetteer: DataFrame, cell_deg: float = 1.0, dedup: bool = True
) -> DataFrame:
    """Point count, salary sum and mean per job and map grid cell."""
    facts = salary_facts(salaries)
    if dedup:
        facts = facts.distinct()
    located = geocode(facts, gazetteer).where(
        F.col("job").isNotNull() & F.col("salary_med").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    cells = located.select(
        "job",
        F.floor(F.col("lon") / F.lit(float(cell_deg))).cast("bigint").alias("cell_x"),
        F.floor(F.col("lat") / F.lit(float(cell_deg))).cast("bigint").alias("cell_y"),
        "salary_med",
    )
    agg = cells.groupBy("job", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("points"), F.sum(F.col("salary_med").cast("bigint")).alias("salary_sum")
    )
    return agg.withColumn("salary_mean", F.col("salary_sum") / F.col("points"))


def city_job_profile(salaries: DataFrame, location: str | None = None, dedup: bool = True) -> DataFrame:
    """Per city and job: summed salary (bar height) and top demand level (colour)."""
    facts = salary_facts(salaries)
    if dedup:
        facts = facts.distinct()
    facts = facts.where(F.col("job").isNotNull() & F.col("loc").isNotNull())
    if location is not None:
        facts = facts.where(F.col("loc") == F.lit(location))
    return facts.groupBy(F.col("loc").alias("location"), "job").agg(
        F.sum(F.col("salary_med").cast("bigint")).alias("salary"),
        F.max(demand_level("demand")).alias("demand_level"),
    )


def demand_by_location(salaries: DataFrame, gazetteer: DataFrame, job: str | None = None) -> DataFrame:
    """Top demand level of each job in each city, with the city's coordinates."""
    facts = salary_facts(salaries).where(F.col("job").isNotNull() & F.col("loc").isNotNull())
    if job is not None:
        facts = facts.where(F.col("job") == F.lit(job))
    levels = facts.groupBy("job", "loc").agg(F.max(demand_level("demand")).alias("demand_level"))
    return geocode(levels, gazetteer).select(
        "job", F.col("loc").alias("location"), "lon", "lat", "demand_level"
    )


def location_extracts(salaries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Facts of gazetteer cities: ``city_slug, location, job, salary_med, demand`` (level)."""
    facts = salary_facts(salaries)
    cities = gazetteer.select(F.col("location").alias("loc")).distinct()
    kept = facts.join(cities, "loc", "left_semi")
    return kept.select(
        city_slug("loc").alias("city_slug"), F.col("loc").alias("location"), "job", "salary_med",
        demand_level("demand").alias("demand"),
    )


def job_extracts(salaries: DataFrame, gazetteer: DataFrame, strict: bool = False) -> DataFrame:
    """Geocoded, demand-encoded facts per job: ``job_slug, job, location, salary_med, demand, lon, lat``."""
    facts = salary_facts(salaries).where(F.col("job").isNotNull())
    coded = facts.withColumn("demand", encode_demand("demand", strict))
    located = geocode(coded, gazetteer, strict)
    return located.select(
        job_slug("job").alias("job_slug"), "job", F.col("loc").alias("location"), "salary_med", "demand", "lon", "lat"
    )
