"""Column expressions that turn stored model replies into JSON items, JVM-side.

Replies are meant to be JSON arrays but arrive fenced in markdown, wrapped in an object,
truncated or as prose. Parsing stays in Spark's own JSON and variant functions so a
reply table of any size is read in whole-stage code without a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markdown code fence: three backticks and an optional language word.
FENCE_PATTERN = r"```[A-Za-z0-9_+\-]*"


def strip_fences(text: Column) -> Column:
    """Remove every code fence anywhere in the text, then surrounding white space (newlines too)."""
    unfenced = F.when(text.contains("```"), F.regexp_replace(text, FENCE_PATTERN, "")).otherwise(text)
    return F.btrim(unfenced, F.lit(" \t\n\v\f\r"))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def json_array_items(text: Column, unwrap_object: bool = False) -> Column:
    """``array<string>`` of the item JSON texts of a (fence-stripped) reply, or NULL.

    The reply must be one JSON array; with ``unwrap_object`` an object is accepted too and
    its first member (in the order written) whose value is an array is used. A bare value,
    invalid or truncated JSON, or trailing text gives NULL.
    """

    def array_in(clean: Column) -> Column:
        array_json = F.when(clean.startswith("[") & clean.endswith("]"), clean)
        if not unwrap_object:
            return array_json
        members = F.map_entries(F.from_json(clean, "map<string,variant>"))
        is_array = lambda e: F.schema_of_variant(e["value"]).startswith("ARRAY")
        first_array = F.to_json(F.filter(members, is_array)[0]["value"])
        return F.when(clean.startswith("{") & clean.endswith("}"), first_array).otherwise(array_json)

    def items_of(array_json: Column) -> Column:
        parsed = F.try_parse_json(array_json)
        items = F.transform(F.try_variant_get(parsed, "$", "array<variant>"), lambda v: F.to_json(v))
        # Variants refuse objects that repeat a key. Such an array still counts if it is whole: a
        # member written after it can be read.
        whole = F.get_json_object(F.concat(F.lit('{"items":'), array_json, F.lit(',"end":1}')), "$.end") == "1"
        return F.coalesce(items, F.when(whole, F.from_json(array_json, "array<string>")))

    return evaluated_once(strip_fences(text), lambda clean: evaluated_once(array_in(clean), items_of))


def json_field(item: Column, field: str, kind: str = "string") -> Column:
    """One top-level field of a JSON object text, converted to ``kind`` (NULL if absent or unconvertible)."""
    # The second reading serves objects that repeat a key.
    repeated = F.when(F.try_parse_json(item).isNull(), F.get_json_object(item, f"$.{field}").try_cast(kind))
    return F.coalesce(F.try_variant_get(F.try_parse_json(item), f"$.{field}", kind), repeated)


def json_keys(item: Column) -> Column:
    """Top-level keys of a JSON object text, NULL for any other JSON value."""
    return F.json_object_keys(item)
