"""Derive the feed's schema from the messages themselves.

Each message is walked once, inside the tasks, by a small JSON walker run
through ``mapInArrow`` (Arrow batches, not rows): it emits the distinct
``(field_path, kind)`` pairs of its batch. Spark then merges the pairs across the
whole topic with a two-level aggregation, so only a handful of rows per batch
ever leave a task. Spark's own ``spark.read.json`` inference is not used because
it collapses mixed shapes (an object here, a scalar there) into one string
column and reports always-empty arrays as string arrays.

Paths join field names with ``.``; a field holding an array is followed by
``[]`` and its elements share that path. Kinds: boolean, long (integral
number), double, string; JSON null adds the path with no kind.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIRS_SCHEMA = "field_path string, kind string"


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


# JSON kind of each Python type json.loads produces for a scalar.
_KINDS = {bool: "boolean", int: "long", float: "double", str: "string", type(None): None}


def _walk(doc, out: set) -> None:
    """Add the (path, kind) pair of every scalar under ``doc`` to ``out``.

    Iterative, so deep documents cannot exhaust the call stack.
    """
    stack = [(doc, "")]
    while stack:
        value, path = stack.pop()
        kind = type(value)
        if kind is dict:
            prefix = path + "." if path else ""
            stack.extend((child, prefix + name) for name, child in value.items())
        elif kind is list:
            inner = path + "[]"
            stack.extend((child, inner) for child in value)
        else:
            out.add((path, _KINDS.get(kind, "string")))


def json_paths(text: bytes | str | None) -> set:
    """The (path, kind) pairs of one message; empty unless it is a UTF-8 JSON object.

    Messages nested too deeply to read, or with field names that are no valid text, are
    ignored as well.
    """
    if text is None:
        return set()
    try:
        if isinstance(text, (bytes, bytearray)):
            text = bytes(text).decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant)
    except (RecursionError, ValueError):
        return set()
    out: set = set()
    if isinstance(doc, dict):
        _walk(doc, out)
    try:
        "".join(path for path, _ in out).encode()
    except UnicodeEncodeError:
        return set()
    return out


def _pairs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: set = set()
        for text in batch.column(0).to_pylist():
            seen |= json_paths(text)
        pairs = sorted(seen, key=lambda p: (p[0], p[1] or ""))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in pairs], pa.string()), pa.array([k for _, k in pairs], pa.string())],
            names=["field_path", "kind"])


def infer_feed_schema(records: DataFrame) -> DataFrame:
    """``(field_path, json_type)`` for every scalar path seen in the records' values.

    json_type is the single kind seen; ``double`` when long and double mix;
    ``string`` for any other mix or when only nulls were seen.
    """
    pairs = records.select("value").mapInArrow(_pairs_of_batches, _PAIRS_SCHEMA).distinct()
    kinds = pairs.groupBy("field_path").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"))
    json_type = (F.when(F.size("kinds") == 1, F.col("kinds")[0])
                 .when(F.array_join("kinds", ",") == F.lit("double,long"), F.lit("double"))
                 .otherwise(F.lit("string")))
    return kinds.select("field_path", json_type.alias("json_type"))


# Ship the walker to the Python workers by value, so executors need only pyarrow
# and the standard library, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
