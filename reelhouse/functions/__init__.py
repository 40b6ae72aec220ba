"""Column expressions shared by the operators: dates, text limits, JSON and guards."""

from reelhouse.functions.dates import iso_date, strict_iso_date
from reelhouse.functions.guards import fail_if, first_failure
from reelhouse.functions.jsonish import json_object, json_array_of_objects, has_keys
from reelhouse.functions.text import trimmed_length

__all__ = [
    "iso_date",
    "strict_iso_date",
    "fail_if",
    "first_failure",
    "json_object",
    "json_array_of_objects",
    "has_keys",
    "trimmed_length",
]
