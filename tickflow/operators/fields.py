"""The fields that JSON responses carry, without a schema known beforehand."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import ship_package

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
_NAMES = ["endpoint", "run_id", "path", "type"]


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def value_paths(body: Any) -> set[tuple[str, str]]:
    """Path and type of every value in a parsed JSON text: ``$``, ``.name`` for members, ``[]`` for elements."""
    found, waiting = set(), [("$", body)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, _KINDS[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return found


def payload_fields(payloads: DataFrame) -> DataFrame:
    """For each endpoint, path and type: the first and last run with such a value, and the number of runs.

    Responses without status 200 or whose body is not JSON are left out.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for endpoint, run, body in zip(*(batch.column(c) for c in ("endpoint", "run_id", "body"))):
                try:
                    paths = value_paths(json.loads(body.as_py(), parse_constant=_no_json))
                except (ValueError, RecursionError):
                    continue
                rows |= {(endpoint.as_py(), run.as_py(), *p) for p in paths}
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if n == "run_id" else pa.string()) for n, c in zip(_NAMES, columns)], _NAMES)

    ship_package(payloads.sparkSession)
    usable = payloads.filter("http_status = 200 AND body IS NOT NULL").select("endpoint", "run_id", "body")
    found = usable.mapInArrow(walk, "endpoint string, run_id bigint, path string, type string").distinct()
    return found.groupBy("endpoint", "path", "type").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.count("*").alias("runs"))


PAYLOAD_FIELDS_SQL = """
WITH RECURSIVE v AS (
  SELECT DISTINCT endpoint, run_id, '$' AS path, body::JSON AS value FROM api_payloads
  WHERE http_status = 200 AND json_valid(body)
  UNION
  SELECT endpoint, run_id, path || inner_value.p, inner_value.x
  FROM (SELECT endpoint, run_id, path, unnest(CASE json_type(value)
          WHEN 'OBJECT' THEN list_transform(json_keys(value), lambda k: {'p': '.' || k, 'x': json_extract(value, '$."' || k || '"')})
          WHEN 'ARRAY' THEN list_transform(json_extract(value, '$[*]'), lambda e: {'p': '[]', 'x': e}) END) AS inner_value
        FROM v) AS t
)
SELECT endpoint, path, CASE WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
                            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE 'number' END AS type,
       min(run_id) AS first_run, max(run_id) AS last_run, count(DISTINCT run_id) AS runs
FROM v GROUP BY ALL
"""
