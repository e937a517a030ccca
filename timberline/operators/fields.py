"""Record-shaping operators: pick, discard, rename, label, tags, key
sanitizing, row filters, routing and schema fitting.

Field paths use dots (``ctx.ip``). Operators resolve paths against the
DataFrame schema once, on the driver, and emit plain projections; nested
structs are rebuilt with ``withField`` / ``dropFields`` so no row-level code
runs. An absent field and a null value are treated alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _split(path: str) -> list[str]:
    return [p for p in re.split(r"[.\s]+", path.strip()) if p]


def field_type(schema: T.StructType, path: str) -> T.DataType | None:
    """The type at a dotted path, or None when the path does not exist."""
    cur: T.DataType = schema
    for part in _split(path):
        if not isinstance(cur, T.StructType):
            return None
        match = [f for f in cur.fields if f.name == part]
        if not match:
            return None
        cur = match[0].dataType
    return cur


def _path_col(path: str) -> Column:
    parts = _split(path)
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = c.getField(p)
    return c


def _pick_struct(base: Column, dtype: T.StructType, subpaths: list[list[str]]) -> Column:
    keep: dict[str, list[list[str]]] = {}
    for sp in subpaths:
        keep.setdefault(sp[0], []).append(sp[1:])
    members = []
    for f in dtype.fields:
        if f.name not in keep:
            continue
        rest = keep[f.name]
        child = base.getField(f.name)
        if any(len(r) == 0 for r in rest) or not isinstance(f.dataType, T.StructType):
            members.append(child.alias(f.name))
        else:
            members.append(_pick_struct(child, f.dataType, rest).alias(f.name))
    return F.when(base.isNotNull(), F.struct(*members))


def pick(df: DataFrame, keys: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keep the listed paths with their nesting (plus the ``keep`` columns).

    A row where every listed path is null is dropped.
    """
    keep = keep or []
    paths = [p for p in keys if field_type(df.schema, p) is not None]
    by_top: dict[str, list[list[str]]] = {}
    for p in paths:
        parts = _split(p)
        by_top.setdefault(parts[0], []).append(parts[1:])
    cols = [F.col(f"`{k}`") for k in keep]
    for f in df.schema.fields:
        if f.name not in by_top or f.name in keep:
            continue
        rest = by_top[f.name]
        if any(len(r) == 0 for r in rest) or not isinstance(f.dataType, T.StructType):
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(_pick_struct(F.col(f"`{f.name}`"), f.dataType, rest).alias(f.name))
    if not paths:
        return df.select(*cols).limit(0)
    present = F.lit(False)
    for p in paths:
        present = present | _path_col(p).isNotNull()
    return df.filter(present).select(*cols)


def discard(df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove paths; a missing path is no error."""
    out = df
    for p in keys:
        if field_type(out.schema, p) is None:
            continue
        parts = _split(p)
        if len(parts) == 1:
            out = out.drop(parts[0])
        else:
            out = out.withColumn(parts[0], _drop_nested(parts[0], parts[1:]))
    return out


def _drop_nested(top: str, rest: list[str]) -> Column:
    return F.col(f"`{top}`").dropFields(".".join(rest))


def rename(df: DataFrame, key: str, new: str) -> DataFrame:
    """Move a value from ``key`` to ``new``, across nesting levels, overwriting
    the target. A missing source leaves the row unchanged."""
    if field_type(df.schema, key) is None:
        return df
    value = _path_col(key)
    src, dst = _split(key), _split(new)
    out = df.withColumn("__moved", value)
    if len(src) == 1:
        out = out.drop(src[0])
    else:
        out = out.withColumn(src[0], _drop_nested(src[0], src[1:]))
    if len(dst) == 1:
        out = out.withColumn(dst[0], F.col("__moved"))
    else:
        top = dst[0]
        base = F.col(f"`{top}`") if top in out.columns else F.struct()
        out = out.withColumn(top, base.withField(".".join(dst[1:]), F.col("__moved")))
    return out.drop("__moved")


def label(df: DataFrame, key: str, value, override: bool = False,
          error_col: str = "label_error") -> DataFrame:
    """Set a constant. Without ``override`` an existing value stays and the row
    records 'the key <key> already exists'."""
    lit = F.lit(value)
    if key not in df.columns:
        return df.withColumn(key, lit).withColumn(error_col, F.lit(None).cast("string"))
    cur = F.col(key)
    if override:
        return df.withColumn(key, lit.cast(df.schema[key].dataType)).withColumn(error_col, F.lit(None).cast("string"))
    return (df.withColumn(error_col, F.when(cur.isNotNull(), F.lit(f"the key {key} already exists")))
              .withColumn(key, F.coalesce(cur, lit)))


def add_tags(df: DataFrame, tags: dict[str, object] | None = None,
             columns: dict[str, Column] | None = None) -> DataFrame:
    """Add constant tags and tags computed from other columns (host facts,
    origin file). A field that already holds a value keeps it."""
    items: dict[str, Column] = {k: F.lit(v) for k, v in (tags or {}).items()}
    items.update(columns or {})
    out = df
    for name, c in items.items():
        if name in out.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), c))
        else:
            out = out.withColumn(name, c)
    return out


def sanitize_name(name: str) -> str:
    """Letters and digits stay, other characters become '_', a leading '_' goes,
    and a leading digit gains 'K'."""
    out = re.sub(r"[^A-Za-z0-9]", "_", name)
    out = out[1:] if out.startswith("_") else out
    if out[:1].isdigit():
        out = "K" + out
    return out


def _sanitize_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(sanitize_name(f.name), _sanitize_type(f.dataType), f.nullable)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_sanitize_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, _sanitize_type(dtype.valueType), dtype.valueContainsNull)
    return dtype


def sanitize_keys(df: DataFrame, skip: list[str] | None = None) -> DataFrame:
    """Rewrite every field name, nested ones included (a plan-time rename). Of columns whose
    names become equal, ignoring case, the later ones get a number: ``a_b``, ``a_b_2``."""
    skip = skip or []
    cols, taken = [], {name.lower() for name in skip}
    for f in df.schema.fields:
        if f.name in skip:
            cols.append(F.col(f"`{f.name}`"))
            continue
        new_type = _sanitize_type(f.dataType)
        c = F.col(f"`{f.name}`")
        if new_type != f.dataType:
            c = c.cast(new_type)
        name = new = sanitize_name(f.name)
        number = 1
        while new.lower() in taken:
            number += 1
            new = f"{name}_{number}"
        taken.add(new.lower())
        cols.append(c.alias(new))
    return df.select(*cols)


def filter_rows(df: DataFrame, keys: list[str], pattern: str | None = None,
                mode: str = "remove") -> DataFrame:
    """Keep or remove rows where any listed field, as text, contains a match.

    With no pattern a row matches when any listed field is present.
    """
    if mode not in ("remove", "keep"):
        raise ValueError("mode must be 'remove' or 'keep'")
    match = F.lit(False)
    for k in keys:
        if field_type(df.schema, k) is None:
            continue
        c = _path_col(k)
        hit = c.isNotNull() if pattern is None else F.coalesce(c.cast("string").rlike(pattern), F.lit(False))
        match = match | hit
    return df.filter(~match if mode == "remove" else match)


def route(df: DataFrame, key: str, routes: list[tuple[object, str]], default: str,
          match: str = "equal", out_col: str = "output") -> DataFrame:
    """Name each row's output: the first route whose value equals (or is
    contained in) the key's text wins; null or unmatched rows take ``default``."""
    if match not in ("equal", "contains", "prefix"):
        raise ValueError("match must be 'equal', 'contains' or 'prefix'")
    c = F.col(key).cast("string")
    expr = None
    for value, output in routes:
        cond = {"equal": c == F.lit(str(value)), "contains": c.contains(str(value)), "prefix": c.startswith(str(value))}[match]
        expr = F.when(cond, F.lit(output)) if expr is None else expr.when(cond, F.lit(output))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out_col, expr)


# Bits of a record id for partition, offset and elem. Ids of the first layout are positive;
# the others share the negative numbers, told apart by the two bits after the sign.
ID_LAYOUTS = ((11, 40, 12), (11, 32, 18), (6, 37, 18), (16, 33, 12), (11, 24, 26))


def id_layouts() -> list[tuple[int, tuple[int, int, int]]]:
    """Each layout's least id and its bits."""
    return [(-(1 << 63) + ((i - 1) << 61) if i else 0, bits) for i, bits in enumerate(ID_LAYOUTS)]


def stable_record_id(*cols: str | Column) -> Column:
    """A 64-bit id for (partition int, offset long, elem int) positions.

    The three parts are packed into disjoint bit ranges by the first layout of
    ID_LAYOUTS that holds them, so no two positions share an id. A position that fits
    none has a null id, and ``record_id_error`` names it. A null part gives a null id.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    p, o, e = [c.cast("bigint") for c in parts]
    found = []
    for least, (p_bits, o_bits, e_bits) in id_layouts():
        fits = (p.between(0, (1 << p_bits) - 1) & o.between(0, (1 << o_bits) - 1) & e.between(0, (1 << e_bits) - 1))
        found.append(F.when(fits, F.lit(least).cast("bigint") + F.shiftleft(p, o_bits + e_bits) + F.shiftleft(o, e_bits) + e))
    return F.coalesce(*found)


def record_id_error(*cols: str | Column) -> Column:
    """Why a position without a null part has no ``stable_record_id``, else null."""
    p, o, e = [F.col(c) if isinstance(c, str) else c for c in cols]
    whole = p.isNotNull() & o.isNotNull() & e.isNotNull()
    return F.when(whole & stable_record_id(p, o, e).isNull(), F.format_string("no record id for position %s/%s/%s", p, o, e))


def conform(df: DataFrame, schema: list[dict], keep_rest: bool = False, id_cols: list[str] | None = None,
            send_time: str | None = None) -> DataFrame:
    """Fit records to a target schema.

    Each entry is {"name", "type", "required", "default", "alias"}: the value
    comes from ``alias`` (or ``name``), a value of the wrong type becomes null
    (``try_cast``), and a required null takes the default. ``keep_rest`` keeps
    the other columns; ``id_cols``, the names of a record's partition, offset and elem, adds a
    ``record_id`` that no other position has, with ``record_id_error`` (see
    ``stable_record_id``); ``send_time`` adds the send time.
    """
    spark_types = {"long": "bigint", "float": "double", "string": "string", "bool": "boolean",
                   "date": "timestamp", "boolean": "boolean", "double": "double", "bigint": "bigint"}
    cols, used = [], set()
    for f in schema:
        src = f.get("alias") or f["name"]
        used.add(src)
        dtype = spark_types.get(f.get("type", "string"), f.get("type", "string"))
        if src in df.columns:
            c = F.col(f"`{src}`")
            c = c if df.schema[src].dataType.simpleString() == dtype else c.try_cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if f.get("required") and f.get("default") is not None:
            c = F.coalesce(c, F.lit(f["default"]).cast(dtype))
        cols.append(c.alias(f["name"]))
    if keep_rest:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in used and c not in {f["name"] for f in schema}]
    out = df.select(*cols, *[F.col(c) for c in (id_cols or []) if c not in used])
    if id_cols:
        out = out.withColumns({"record_id": stable_record_id(*id_cols), "record_id_error": record_id_error(*id_cols)})
    if send_time:
        out = out.withColumn("send_time", F.to_timestamp(F.lit(send_time)))
    return out
