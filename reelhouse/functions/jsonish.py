"""JSON parsing that keeps track of which keys are present.

``from_json`` into a struct cannot tell a missing key from a JSON null, and the
jobs must fail on the first but accept the second. Parsing an object into
``map<string,string>`` keeps every top-level key, with nested values as JSON
text that can be parsed further.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT = "map<string,string>"
ARRAY_OF_OBJECTS = f"array<{OBJECT}>"
ARRAY_OF_STRINGS = "array<string>"


def json_object(text: Column) -> Column:
    """The text as a JSON object of raw values; NULL when it is anything else.

    ``from_json`` reads the first value and ignores what follows it. So the text is read as
    the first of two elements, of which the second marks the end with the text's hash:
    whatever the text has after its object, the array then differs.
    """
    mark = F.xxhash64(text).cast("string")
    whole = F.concat(F.lit("["), text, F.lit(',{"":"'), mark, F.lit('"}]'))
    read = F.from_json(whole, ARRAY_OF_OBJECTS, {"allowSingleQuotes": "false"})
    return F.when((F.size(read) == 2) & (F.try_element_at(F.get(read, F.lit(1)), F.lit("")) == mark), F.get(read, F.lit(0)))


def json_array_of_objects(text: Column) -> Column:
    """A JSON array as an array of maps, NULL for each element that is not an object; NULL when it is no array.

    A string whose content looks like an object is still a string, which only its variant tells.
    """
    kinds = F.transform(F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"), F.schema_of_variant)
    return F.zip_with(json_strings(text), kinds, lambda e, kind: F.when(kind.startswith("OBJECT"), json_object(e)))


def json_strings(text: Column) -> Column:
    """A JSON array of strings; NULL for JSON null or text that is not an array."""
    return F.from_json(text, ARRAY_OF_STRINGS)


def has_keys(obj: Column, *keys: str) -> Column:
    """True when the parsed object holds every key, whatever its value (JSON null included)."""
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.map_contains_key(obj, key)
    return cond
