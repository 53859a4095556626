"""Small static lookups, inlined into the query plan to avoid a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def classify_code(
    code: Column, codes_by_class: Mapping[str | int, str], default: str | int
) -> Column:
    """Return the class whose space-separated list contains ``code``.

    Unmatched and null codes map to ``default``.
    """
    matches = (
        when(code.isin(codes.split()), name) for name, codes in codes_by_class.items()
    )
    return coalesce(*matches, lit(default))
