"""JSON body helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_text(body: Column) -> Column:
    """The body if it is text of a JSON array, else null.

    ``from_json`` with an array schema would wrap a lone object into a
    one-element array; bodies that are not arrays are invalid captures.
    Cut-off arrays are rejected by ``from_json`` itself.
    """
    return F.when(F.ltrim(body, F.lit(" \t\r\n")).startswith("["), body)


def body_status(body: Column) -> Column:
    """Classify a captured body: null, invalid (not a JSON array), empty or ok."""
    n = F.json_array_length(array_text(body))
    return (F.when(body.isNull(), F.lit("null"))
            .when(n.isNull(), F.lit("invalid"))
            .when(n == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))
