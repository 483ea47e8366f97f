"""Column -> Column functions: text cleaning, file keys and label encodings."""

from jobscope.functions.keys import (
    DEMAND_LEVELS,
    city_slug,
    demand_level,
    encode_demand,
    job_slug,
)
from jobscope.functions.text import (
    DEFAULT_STOPWORDS,
    SEPARATORS,
    clean_text,
    fold_case,
    remove_stopwords,
    space_separators,
    strip_digits,
    strip_symbols,
    tokens,
)

__all__ = [
    "DEFAULT_STOPWORDS",
    "DEMAND_LEVELS",
    "SEPARATORS",
    "city_slug",
    "clean_text",
    "demand_level",
    "encode_demand",
    "fold_case",
    "job_slug",
    "remove_stopwords",
    "space_separators",
    "strip_digits",
    "strip_symbols",
    "tokens",
]
