"""Parsing and validation of YAML metric view definitions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import yaml

VERSIONS = ("1.1",)

_REQUIRED_KEYS = {"version", "source"}
_OPTIONAL_KEYS = {"comment", "filter", "dimensions", "measures"}

# A table name of up to three parts, each optionally backtick-quoted. Any other source is a query.
_NAME_PART = r"(?:\w+|`[^`]+`)"
_TABLE_NAME = re.compile(rf"{_NAME_PART}(?:\.{_NAME_PART}){{0,2}}")


class MetricViewError(ValueError):
    """Raised for an invalid metric view definition or query. The message identifies the cause."""


@dataclass(frozen=True)
class Definition:
    """A metric view's source, filter, and named SQL expressions for dimensions and measures."""

    version: str
    comment: str
    source: str
    filter: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]

    @classmethod
    def from_yaml(cls, yaml_text: str) -> Self:
        """Parse and validate a YAML definition. All scalars are loaded as strings."""
        try:
            document = yaml.load(yaml_text, Loader=yaml.BaseLoader)
        except yaml.YAMLError as error:
            raise MetricViewError(f"the definition is not YAML: {error}") from error
        if not isinstance(document, dict):
            raise MetricViewError("a definition must be a YAML mapping")
        if missing := _REQUIRED_KEYS - document.keys():
            raise MetricViewError(f"the definition lacks {sorted(missing)}")
        if unknown := document.keys() - _REQUIRED_KEYS - _OPTIONAL_KEYS:
            raise MetricViewError(f"the definition has unknown keys {sorted(unknown)}")
        if document["version"] not in VERSIONS:
            raise MetricViewError(
                f"version {document['version']} is not one of {VERSIONS}"
            )

        dimensions = _parse_entries(document, "dimensions")
        measures = _parse_entries(document, "measures")
        names = [name.lower() for name, _ in dimensions + measures]
        if not names:
            raise MetricViewError("the definition has neither dimensions nor measures")
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise MetricViewError(f"the names {sorted(duplicates)} are defined twice")
        return cls(
            version=document["version"],
            comment=_parse_text_field(document, "comment"),
            source=_parse_text_field(document, "source"),
            filter=_parse_text_field(document, "filter"),
            dimensions=dict(dimensions),
            measures=dict(measures),
        )

    def rows_sql(self) -> str:
        """Build the SQL query that selects the filtered source rows."""
        source = (
            self.source
            if _TABLE_NAME.fullmatch(self.source)
            else f"(\n{self.source}\n)"
        )
        return f"SELECT * FROM {source}" + (
            f" WHERE (\n{self.filter}\n)" if self.filter else ""
        )


def _parse_text_field(document: Mapping, key: str) -> str:
    value = document.get(key, "")
    if not isinstance(value, str):
        raise MetricViewError(f"{key} must be text")
    return value.strip()


def _parse_entries(document: Mapping, key: str) -> list[tuple[str, str]]:
    entries = []
    for entry in document.get(key) or []:
        if (
            not isinstance(entry, dict)
            or not entry.get("name")
            or not entry.get("expr")
        ):
            raise MetricViewError(
                f"each of the {key} needs a name and an expr, unlike {entry!r}"
            )
        entries.append(
            (_parse_text_field(entry, "name"), _parse_text_field(entry, "expr"))
        )
    return entries
