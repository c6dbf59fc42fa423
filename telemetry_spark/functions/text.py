"""Comma lists and other small text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_list(text: Column) -> Column:
    """Split a comma list into trimmed, upper-cased, non-empty items.

    A null or blank list gives null, which callers read as "no filter".
    """
    items = F.filter(F.transform(F.split(text, ","), lambda x: F.upper(F.trim(x))), lambda x: x != "")
    return F.when(F.size(items) > 0, items)
