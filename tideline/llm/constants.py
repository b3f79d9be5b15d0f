"""Embed small tables in a query plan as literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON. Spark parses it once during planning, whereas ``lit`` builds every element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
