"""Country-code predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_well_formed_code(code: Column) -> Column:
    """Exactly three upper-case letters A to Z, no spaces; false (not null) for null."""
    return F.coalesce(code.rlike(r"\A[A-Z]{3}\z"), F.lit(False))


def cleaned_code(code: Column) -> Column:
    """The code with surrounding white space removed and upper-cased."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))
