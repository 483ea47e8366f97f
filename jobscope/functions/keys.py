"""File keys and label encodings for salary facts, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Demand labels of the salary survey and their levels, lowest first.
DEMAND_LEVELS = (
    ("Very Low", 1),
    ("Low", 2),
    ("Medium", 3),
    ("High", 4),
    ("Very High", 5),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def demand_level(c: Column | str) -> Column:
    """Level 1..5 of an exactly matching demand label; any other label is NULL."""
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    label = _col(c)
    for name, level in DEMAND_LEVELS:
        expr = expr.when(label == F.lit(name), F.lit(level))
    return expr.otherwise(F.lit(None).cast("int"))


def encode_demand(c: Column | str, strict: bool = False) -> Column:
    """Encode a demand label as its level.

    With ``strict`` the query fails on the first label (NULL included) that is
    not one of the five, instead of yielding NULL.
    """
    level = demand_level(c)
    if not strict:
        return level
    label = _col(c)
    return F.when(level.isNotNull(), level).otherwise(
        F.raise_error(F.concat(F.lit("unknown demand label: "), F.coalesce(label, F.lit("NULL"))))
    ).cast("int")


def job_slug(c: Column | str) -> Column:
    """File key of a job title: the title with every space and '/' removed."""
    return F.translate(_col(c), " /", "")


def city_slug(c: Column | str) -> Column:
    """File key of a location: text before the first comma, spaces to '_'."""
    return F.translate(F.substring_index(_col(c), ",", 1), " ", "_")
