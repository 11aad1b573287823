"""Column expressions shared by the operators and jobs."""

from strata.functions.dates import age_on, drop_date, ingest_ts, utc_instant
from strata.functions.draws import draw
from strata.functions.keys import foreign_surrogate, membership_id, payment_id, surrogate
from strata.functions.text import clean, clean_strings, code, fold

__all__ = [
    "age_on",
    "clean",
    "clean_strings",
    "code",
    "draw",
    "drop_date",
    "fold",
    "foreign_surrogate",
    "ingest_ts",
    "membership_id",
    "payment_id",
    "surrogate",
    "utc_instant",
]
