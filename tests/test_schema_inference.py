import json

from quaywise.operators.schema_inference import infer_feed_schema, json_paths


def test_json_paths_shapes():
    doc = {"a": 1, "b": [1.5, {"c": None}], "d": {}, "e": [], "f": [[True]], "g": "x"}
    assert json_paths(json.dumps(doc)) == {("a", "long"), ("b[]", "double"), ("b[].c", None),
                                           ("f[][]", "boolean"), ("g", "string")}
    assert json_paths("[1, 2]") == set() and json_paths("{broken") == set() and json_paths(None) == set()
    assert json_paths(b"\xff\xfe") == set() and json_paths('{"n": NaN}') == set()


def test_infer_merges_kinds(spark):
    docs = [{"x": 1, "y": True, "z": None, "w": 1}, {"x": 2.5, "y": "s", "w": 2}, {"fault": {"m": "e"}}]
    df = spark.createDataFrame([(bytearray(json.dumps(d).encode()),) for d in docs] + [(None,)], "value binary")
    got = {r.field_path: r.json_type for r in infer_feed_schema(df).collect()}
    assert got == {"x": "double", "y": "string", "z": "string", "w": "long", "fault.m": "string"}


def _brute_paths(doc, path="", out=None):
    out = {} if out is None else out
    if isinstance(doc, dict):
        for k, v in doc.items():
            _brute_paths(v, f"{path}.{k}" if path else k, out)
    elif isinstance(doc, list):
        for v in doc:
            _brute_paths(v, path + "[]", out)
    else:
        kind = {bool: "boolean", int: "long", float: "double", str: "string"}.get(type(doc))
        out.setdefault(path, set())
        if kind:
            out[path].add(kind)
    return out


def test_infer_matches_brute_force_on_tables(spark, odd):
    import pyarrow.parquet as pq

    kinds = {}
    for value in pq.read_table(f"{odd}/feed_records.parquet", columns=["value"])["value"].to_pylist():
        try:
            doc = json.loads(value.decode("utf-8")) if value is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict):
            for p, k in _brute_paths(doc).items():
                kinds.setdefault(p, set()).update(k)
    expected = {p: (next(iter(k)) if len(k) == 1 else "double" if k == {"long", "double"} else "string")
                for p, k in kinds.items()}
    got = {r.field_path: r.json_type for r in infer_feed_schema(spark.read.parquet(f"{odd}/feed_records.parquet"))
           .collect()}
    assert got == expected
