"""Collection literals for column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, parse_json


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dictionary. ``lit`` would make one JVM call per element."""
    return parse_json(lit(json.dumps(value))).cast(data_type)
