"""XML documents of any structure as rows of fields."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def document_fields(text: str) -> list[tuple[str, str, str]]:
    """(path, name, value) of every attribute, and of every element with text of its own.

    A path leads from the root, each element with its position among siblings of
    that name. Raises ``expat.ExpatError`` if the text is not well-formed.
    """
    found: list[tuple[str, str, str]] = []
    inside: list[tuple[str, str, Counter, list[str]]] = [("", "", Counter(), [])]

    def start(name: str, attributes: dict[str, str]) -> None:
        above, _, siblings, _ = inside[-1]
        siblings[name] += 1
        path = f"{above}/{name}[{siblings[name]}]".lstrip("/")
        found.extend((f"{path}/@{key}", key, value) for key, value in attributes.items())
        inside.append((path, name, Counter(), []))

    def end(_: str) -> None:
        path, name, _, texts = inside.pop()
        value = "".join(texts).strip()
        if value:
            found.append((path, name, value))

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda data: inside[-1][3].append(data)
    parser.Parse(text.encode("utf-8", "surrogatepass"), True)
    return found


def xml_fields(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """One row per value in each document: ``path``, ``name``, ``value`` and, if it is one, ``number``.

    Text that is not well-formed gives one row with an empty path, ``rejected`` and its text in ``raw``.
    """
    kinds = [df.schema[key] for key in keys]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            owner: list[int] = []
            for i, text in enumerate(batch.column(len(keys)).to_pylist()):
                try:
                    found = [(*field, False, None) for field in document_fields(text or "")]
                except (expat.ExpatError, ValueError):
                    found = [("", None, None, True, text)]
                rows += found
                owner += [i] * len(found)
            own = batch.select(keys).take(pa.array(owner, pa.int64()))
            types = pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string()
            yield pa.RecordBatch.from_arrays([*own.columns, *[pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]],
                                             [*keys, "path", "name", "value", "rejected", "raw"])

    schema = ", ".join([f"`{kind.name}` {kind.dataType.simpleString()}" for kind in kinds]
                       + ["path string, name string, value string, rejected boolean, raw string"])
    rows = df.select(*keys, value_col).mapInArrow(read, schema)
    number = F.when(F.col("value").rlike(NUMBER), F.col("value").try_cast("double"))
    return rows.select(*keys, "path", "name", "value", number.alias("number"), "rejected", "raw")


def flatten_xml(df: DataFrame, keys: list[str], value_col: str, keep_strings: bool = False) -> DataFrame:
    """One row per document with its values in maps by their last name: ``fields`` as text and, unless
    ``keep_strings``, ``numbers``. Of a repeated name the last value counts."""
    rows = xml_fields(df, keys, value_col).filter("NOT rejected")
    last = rows.groupBy(*keys, "name").agg(F.max_by(F.struct("value", "number"), "path").alias("last"))

    def by_name(field: str):
        pairs = F.collect_list(F.when(F.col(f"last.{field}").isNotNull(), F.struct("name", f"last.{field}")))
        return F.map_from_entries(pairs)

    return last.groupBy(*keys).agg(by_name("value").alias("fields"), *([] if keep_strings else [by_name("number").alias("numbers")]))
