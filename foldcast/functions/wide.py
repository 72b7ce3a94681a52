"""Helpers for building expressions over all features of a wide table.

Every ``Column`` call costs several JVM round trips, which adds up to seconds on a table with a
hundred features. These helpers take one SQL string per feature and make a single call.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldcast.functions.schema import quote

# Per-feature SQL templates: a null-preserving 64-bit hash and a cast to double.
HASH_SQL = "nvl2({0}, xxhash64({0}), null)"
TO_DOUBLE_SQL = "try_cast({0} AS double)"


def expand_template(template: str, features: Iterable[str]) -> list[str]:
    """Render a SQL template once per feature, substituting the quoted name for ``{0}``."""
    return [template.format(quote(name)) for name in features]


def array_of(expressions: Iterable[str], sql_type: str | None = None) -> Column:
    """Combine SQL expressions into an array. ``sql_type`` sets the element type, even if empty."""
    array_sql = f"array({', '.join(expressions)})"
    return F.expr(f"cast({array_sql} AS array<{sql_type}>)" if sql_type else array_sql)


def literal_array(values: Iterable[str | int], sql_type: str = "string") -> Column:
    """Build a literal array of strings or integers."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{sql_type}>")
