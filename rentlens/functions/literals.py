"""Lookup tables as literal columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested Python lists and dicts to an array or map literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
