"""Pure-Python reference model of the schemaless record loader, processing one record at a time."""

import json
import re
from dataclasses import dataclass
from itertools import groupby

import yaml

from tests.support.tables import DataSet

STORED_TYPES = {
    "id": "text",
    "title": "text",
    "plays": "bigint",
    "rating": "double",
    "restored": "boolean",
    "tags": "json",
    "shelf": "text",
}


@dataclass
class Record:
    table: str
    path: str
    position: int
    fields: dict

    @property
    def id(self) -> str | None:
        return value_to_text(self.fields.get("id", f"{self.path}#{self.position}"))


def to_json(value) -> str:
    return json.dumps(
        value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), default=str
    )


def value_to_text(value) -> str | None:
    if value is None:
        return None
    return to_json(value) if isinstance(value, (list, dict)) else str(value)


def infer_value_type(value) -> str:
    type_mapping = {
        bool: "boolean",
        int: "bigint",
        float: "double",
        list: "json",
        dict: "json",
    }
    return type_mapping.get(type(value), "text")


def parse_record_file(file_bytes: bytes) -> tuple[str, list[dict]]:
    try:
        root = yaml.load(file_bytes.decode(), yaml.CSafeLoader)
    except (yaml.YAMLError, ValueError, KeyError):
        return "unreadable", []
    if root in (None, []):
        return "empty", []
    items = root if isinstance(root, list) else [root]
    if any(not isinstance(item, dict) for item in items):
        return "bad_shape", []
    return "ok", [{str(key): value for key, value in item.items()} for item in items]


def get_table_name(file: dict) -> str:
    return "yaml_data" if file["table_name"] is None else file["table_name"]


def read_records(data: DataSet, table: str | None = None) -> list[Record]:
    files = sorted(
        data.rows("record_files"),
        key=lambda file: (file["modified_at"], file["file_path"]),
    )
    return [
        Record(get_table_name(file), file["file_path"], position, fields)
        for file in files
        if table in (None, get_table_name(file))
        for position, fields in enumerate(
            parse_record_file(file["file_bytes"])[1], start=1
        )
    ]


def infer_column_types(records: list[Record]) -> dict[str, str]:
    observed_types: dict[str, set] = {}
    for record in records:
        for key, value in (record.fields | {"id": ""}).items():
            observed_types.setdefault(key, set()).add(infer_value_type(value))
    return {
        key: "json" if "json" in types else "text" if len(types) > 1 else min(types)
        for key, types in observed_types.items()
    }


def convert_value(value, column_type: str, any_float: bool = False):
    """Cast ``value`` to ``column_type``, raising ``ValueError`` if it is incompatible."""
    text = value_to_text(value)
    if value is None or column_type == "text":
        return text
    if column_type == "json":
        return to_json(value)
    if column_type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if (
        column_type == "bigint"
        and re.fullmatch(r"[-+]?\d+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if column_type == "double" and (any_float or re.fullmatch(r"[-+.\deE]+", text)):
        return float(text)
    raise ValueError(value)


def convert_record(
    record: Record, column_types: dict[str, str], any_float: bool = False
) -> dict | None:
    """Return the record's fields cast to their column types, or None if it is rejected."""
    try:
        values = {
            key: convert_value(value, column_types[key], any_float)
            for key, value in record.fields.items()
        }
    except ValueError:
        return None
    return None if record.id is None else values | {"id": record.id}


def cell(key: str, column_type: str, value) -> tuple:
    return (
        key,
        column_type,
        *((None, value) if column_type == "double" else (str(value), None)),
    )


class TableModel:
    def __init__(self, data: DataSet | None = None):
        self.types = dict(STORED_TYPES) if data else {}
        self.rows = {row["id"]: row for row in data.rows("yaml_data")} if data else {}
        self.rejected: list[Record] = []

    def merge(self, records: list[Record], new_type: str | None = None) -> "TableModel":
        is_new_table = not self.types
        batch_types = infer_column_types(records)
        for key, column_type in batch_types.items():
            self.types.setdefault(key, new_type or column_type)
        for record in records:
            values = convert_record(record, self.types, any_float=is_new_table)
            if values is None:
                self.rejected.append(record)
            else:
                self.rows.setdefault(record.id, {}).update(
                    dict.fromkeys(batch_types) | values
                )
        return self

    def merge_by_file(
        self, records: list[Record], new_type: str | None = None
    ) -> "TableModel":
        for _, file_records in groupby(records, key=lambda record: record.path):
            self.merge(list(file_records), new_type)
        return self

    def cells(self) -> list[tuple]:
        return [
            (record_id, *cell(key, self.types[key], value))
            for record_id, row in self.rows.items()
            for key, value in row.items()
            if value is not None
        ]

    def columns(self) -> list[tuple]:
        rows = self.rows.values()
        return [
            (
                key,
                column_type,
                ordinal,
                sum(row.get(key) is not None for row in rows),
                len(rows),
            )
            for ordinal, (key, column_type) in enumerate(self.types.items(), start=1)
        ]
