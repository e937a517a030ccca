"""JSON structuring: JSON text to typed rows, one per object.

Text is parsed once into a ``VARIANT`` (``try_parse_json``), which keeps large
integers exact; typed members are then read with ``try_variant_get``, so a
member of the wrong type becomes null without failing the row. A JSON array of
objects yields one row per element, numbered ``elem`` from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of
from .quarantine import finish


def is_object_text(text: Column, parsed: Column) -> Column:
    return parsed.isNotNull() & F.ltrim(text).startswith("{")


def record_variants(text: str | Column) -> tuple[Column, Column]:
    """(array of record variants or null, parsed variant) for JSON text.

    An object gives a one-element array; an array whose elements are all
    objects gives those elements; anything else gives null.
    """
    text = col_of(text)
    parsed = F.try_parse_json(text)
    head = F.substring(F.ltrim(text), 1, 1)
    arr = F.try_variant_get(parsed, "$", "array<variant>")
    all_objects = F.forall(arr, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    records = (F.when(parsed.isNull(), F.lit(None))
               .when(head == "{", F.array(parsed))
               .when((head == "[") & all_objects, arr))
    return records, parsed


def member(rec: Column, path: str, dtype: str) -> Column:
    """A typed member at a JSON path ('$.a.b'); wrong types give null."""
    if dtype == "timestamp":
        return F.try_variant_get(rec, path, "string").try_cast("timestamp")
    return F.try_variant_get(rec, path, dtype)


def _struct_type(fields: dict[str, tuple[str, str]]) -> str | None:
    """One struct type holding every field path ('$.a', '$.a.b'), so a record
    is read with a single cast; None when the paths do not form a tree of
    plain object members."""
    tree: dict = {}
    for path, dtype in fields.values():
        if not path.startswith("$.") or "[" in path or "'" in path or '"' in path:
            return None
        parts = path[2:].split(".")
        node = tree
        for p in parts[:-1]:
            node = node.setdefault(p, {})
            if not isinstance(node, dict):
                return None
        if parts[-1] in node:
            return None
        node[parts[-1]] = "string" if dtype == "timestamp" else dtype

    def render(t: dict) -> str:
        return "struct<" + ", ".join(
            f"`{k}`: {render(v) if isinstance(v, dict) else v}" for k, v in t.items()) + ">"

    return render(tree)


def _from_struct(s: Column, path: str, dtype: str) -> Column:
    c = s
    for p in path[2:].split("."):
        c = c.getField(p)
    return c.try_cast("timestamp") if dtype == "timestamp" else c


def structure_json(df: DataFrame, keys: list[str], fields: dict[str, tuple[str, str]],
                   value_col: str = "value", explode_arrays: bool = True,
                   elem_col: str = "elem") -> DataFrame:
    """Typed rows from JSON text, plus rejected rows (see ``quarantine``).

    ``fields`` maps output names to (JSON path, Spark type). Text that is not a
    JSON object (or, with ``explode_arrays``, a non-empty array of objects) is
    rejected.
    """
    records, _ = record_variants(value_col)
    if not explode_arrays:
        records = F.when(F.size(records) == 1, records)
    staged = df.select(*keys, col_of(value_col).alias("__text"), records.alias("__recs"))
    staged = staged.select(*keys, "__text", F.posexplode_outer("__recs").alias("__pos", "__rec"))
    staged = staged.withColumn(elem_col, F.coalesce(F.col("__pos"), F.lit(0)).cast("int"))
    whole = _struct_type(fields)
    if whole is not None:
        # One cast per record: a member of the wrong type becomes null on its
        # own, as with separate lookups, but the object is walked once.
        staged = staged.withColumn("__s", F.try_variant_get(F.col("__rec"), "$", whole))
        parsed = {name: _from_struct(F.col("__s"), path, dtype) for name, (path, dtype) in fields.items()}
    else:
        parsed = {name: member(F.col("__rec"), path, dtype) for name, (path, dtype) in fields.items()}
    return finish(staged, keys + [elem_col], F.col("__rec").isNotNull(), F.col("__text"), parsed)
