"""Code lists that rank contacts, and case handling of codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timestamps import col_of

# Contact source systems, most trusted first.
SOURCE_PRIORITY = ["mdmp", "wayn", "rtll", "rtls", "cftb"]

# Phone types, most useful first.
PHONE_TYPE_PRIORITY = ["notificphone", "atmphone", "mobilepersonalphone", "mobileworknumber", "homephone"]

# Master data source of customer records and master-key links.
MASTER_SOURCE = "MDMP"

# Customer type description of an individual.
INDIVIDUAL_DESC = "физическое лицо"


def priority(code: Column | str, codes: list[str], lower: bool = True) -> Column:
    """1-based position of ``code`` in ``codes``; an unlisted code or NULL gives NULL.

    With ``lower`` the code is lower-cased first (never trimmed).
    """
    c = col_of(code)
    if lower:
        c = F.lower(c)
    expr = None
    for i, value in enumerate(codes, start=1):
        expr = F.when(c == F.lit(value), F.lit(i)) if expr is None else expr.when(c == F.lit(value), F.lit(i))
    return expr.cast("int")
