"""Avro schema resolution: values written with one schema, read with another.

Fields that only the writer has are dropped, and fields that only the reader has take
its default.  Named types are matched by their names without namespaces.
"""

from __future__ import annotations

from typing import Any

# Types that a value may be read as besides its own.
PROMOTIONS = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"},
              "string": {"bytes"}, "bytes": {"string"}}


class ResolutionError(ValueError):
    """A value of the writer's schema can't be read with the reader's."""


def _named_types(schema: Any, found: dict[str, dict]) -> dict[str, dict]:
    if isinstance(schema, list):
        for branch in schema:
            _named_types(branch, found)
    elif isinstance(schema, dict):
        if "name" in schema and schema.get("type") in ("record", "enum", "fixed"):
            found[schema["name"].rsplit(".", 1)[-1]] = schema
        for field in schema.get("fields", ()):
            _named_types(field["type"], found)
        if isinstance(schema.get("type"), (dict, list)):
            _named_types(schema["type"], found)
    return found


class Resolver:
    """Reads decoded values of the schema ``writer`` as values of the schema ``reader``."""

    def __init__(self, writer: Any, reader: Any):
        self.writer, self.reader = writer, reader
        self.writer_types, self.reader_types = _named_types(writer, {}), _named_types(reader, {})

    def read(self, value: Any) -> Any:
        """The value in the reader's schema; raises :class:`ResolutionError` if there is none."""
        return self._read(value, self.writer, self.reader)

    @staticmethod
    def _full(schema: Any, types: dict[str, dict]) -> Any:
        """The schema behind a type name, or behind a plain type written as an object."""
        if isinstance(schema, str):
            return types.get(schema.rsplit(".", 1)[-1], schema)
        if isinstance(schema, dict) and schema["type"] not in ("record", "enum", "fixed"):
            return schema["type"]
        return schema

    def _alike(self, writer: Any, reader: Any) -> bool:
        writer, reader = self._full(writer, self.writer_types), self._full(reader, self.reader_types)
        if isinstance(writer, dict) and isinstance(reader, dict):
            short = lambda s: s["name"].rsplit(".", 1)[-1]
            return writer["type"] == reader["type"] and (short(writer) == short(reader) or writer["name"] in reader.get("aliases", ()))
        return isinstance(writer, str) and isinstance(reader, str) and (writer == reader or reader in PROMOTIONS.get(writer, ()))

    def _read(self, value: Any, writer: Any, reader: Any) -> Any:
        writer, reader = self._full(writer, self.writer_types), self._full(reader, self.reader_types)
        if isinstance(writer, list):  # of null and one other type
            writer = next(b for b in writer if (self._full(b, self.writer_types) == "null") == (value is None))
            return self._read(value, writer, reader)
        if isinstance(reader, list):
            exact = [b for b in reader if self._full(b, self.reader_types) == writer]
            fitting = exact or [b for b in reader if self._alike(writer, b)]
            if not fitting:
                raise ResolutionError(f"no branch of the reader's union takes {writer!r}")
            return self._read(value, writer, fitting[0])
        if not self._alike(writer, reader):
            raise ResolutionError("the types do not match")
        if isinstance(reader, str):
            return self._promote(value, writer, reader)
        if reader["type"] == "record":
            return self._record(value, writer, reader)
        if reader["type"] == "enum" and value not in reader["symbols"]:
            if "default" not in reader:
                raise ResolutionError(f"the reader does not know {value!r}")
            return reader["default"]
        if reader["type"] == "fixed" and writer["size"] != reader["size"]:
            raise ResolutionError("the sizes differ")
        return value

    @staticmethod
    def _promote(value: Any, writer: str, reader: str) -> Any:
        if reader in ("float", "double") and writer != reader:
            return float(value)
        if {writer, reader} == {"string", "bytes"}:
            return value.encode() if writer == "string" else value.decode()
        return value

    def _record(self, value: dict, writer: dict, reader: dict) -> dict:
        written, out = {f["name"]: f for f in writer["fields"]}, {}
        for field in reader["fields"]:
            name = next((n for n in (field["name"], *field.get("aliases", ())) if n in written), None)
            if name is not None:
                out[field["name"]] = self._read(value[name], written[name]["type"], field["type"])
            elif "default" in field:
                out[field["name"]] = field["default"]
            else:
                raise ResolutionError(f"{field['name']} has no default")
        return out
