"""Distributed YAML decoding. PyYAML parses each file inside a Spark task."""

import math
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelframe.plans.parallel import ensure_parallelism

# Maximum number of files decoded into Python objects at once, to bound worker memory.
FILES_PER_PARTITION = 256

# Alias expansion can make a small file exhaust memory (a "billion laughs" attack). This limits
# how much aliases may add to one file, measured in characters plus a fixed overhead per value.
MAX_EXPANDED_SIZE = 1 << 27
_VALUE_SIZE_OVERHEAD = 64

# Standard tags for each node kind; None and "!" denote an untagged value.
_YAML_TAG_PREFIX = "tag:yaml.org,2002:"
_TEXT_TAGS = (None, "!", f"{_YAML_TAG_PREFIX}str", f"{_YAML_TAG_PREFIX}binary")
_MAPPING_TAGS = (None, "!", f"{_YAML_TAG_PREFIX}map", f"{_YAML_TAG_PREFIX}set")
_LIST_TAGS = (
    None,
    "!",
    f"{_YAML_TAG_PREFIX}seq",
    f"{_YAML_TAG_PREFIX}omap",
    f"{_YAML_TAG_PREFIX}pairs",
)
_MERGE_TAG = f"{_YAML_TAG_PREFIX}merge"

# Sentinels for the role of the next parsed value. For a mapping value, its key is used instead.
_AS_ITEM = object()
_AS_KEY = object()
_AS_MERGE = object()

# In addition to YAMLError, PyYAML raises these when a scalar is invalid for its tag.
_BAD_SCALAR_ERRORS = (
    ValueError,
    LookupError,
    AttributeError,
    TypeError,
    ArithmeticError,
)

_MAX_CACHED_SCALAR_LENGTH = 64


class UnreadableYamlError(ValueError):
    """Raised when a file is not a single well-formed UTF-8 YAML document."""


def is_scalar(value: Any) -> bool:
    return not isinstance(value, (dict, list))


def scalar_to_text(scalar: Any) -> str | None:
    """Format a scalar as text (decimal digits, ``True``/``False``, ISO dates), preserving null."""
    return None if scalar is None else str(scalar)


class YamlDocumentReader:
    """YAML 1.1 reader that caches the parsed values of short plain scalars, including keys."""

    def __init__(self):
        self._types = yaml.CSafeLoader("")
        self._short_plain = lru_cache(1 << 14)(self._plain)
        self._budget = 0
        self._anchors: dict[str, Any] = {}
        self._sizes: dict[int, float] = {}

    def read(self, content: bytes, null_key: str | None = None) -> Any:
        """Parse a file of any nesting depth, converting mapping keys to strings.

        Keys are converted during parsing because Python would otherwise treat ``1`` and ``true``
        as the same key, and ``7`` and ``'7'`` as different keys. An alias references the same
        object as its anchor, so call ``affords`` before expanding a collection.
        """
        self._anchors, self._sizes = {}, {}
        try:
            self._budget = MAX_EXPANDED_SIZE + 2 * _VALUE_SIZE_OVERHEAD * len(
                content.decode("utf-8")
            )
            documents = self._documents(content, null_key)
        except (yaml.YAMLError, *_BAD_SCALAR_ERRORS) as error:
            raise UnreadableYamlError(
                " ".join(str(error).split()) or type(error).__name__
            ) from error
        if len(documents) > 1:
            raise UnreadableYamlError(f"the file holds {len(documents)} documents")
        return documents[0] if documents else None

    def affords(self, collection: list | dict) -> bool:
        """Deduct a collection's expanded size from the budget of the last file read.

        Return False, deducting nothing, if the collection is cyclic or exceeds what remains.
        """
        size = self._size(collection) if self._anchors else 0
        if size > self._budget:
            return False
        self._budget -= size
        return True

    def _size(self, root: list | dict) -> float:
        # A collection's size is infinite until it is fully traversed, so cycles stay infinite.
        stack = [(root, False)]
        while stack:
            value, visited = stack.pop()
            if not visited and id(value) in self._sizes:
                continue
            children = [*value, *value.values()] if isinstance(value, dict) else value
            nested = [child for child in children if not is_scalar(child)]
            if visited:
                scalar_size = sum(
                    len(str(child)) for child in children if is_scalar(child)
                )
                nested_size = sum(self._sizes[id(child)] for child in nested)
                self._sizes[id(value)] = (
                    float(_VALUE_SIZE_OVERHEAD * len(children) + scalar_size)
                    + nested_size
                )
            else:
                self._sizes[id(value)] = math.inf
                stack += [(value, True), *((child, False) for child in nested)]
        return self._sizes[id(root)]

    def _documents(self, content: bytes, null_key: str | None) -> list:
        documents = parent = []
        slot, merge_sources, stack = _AS_ITEM, [], []
        # Fail fast on unclosed brackets, which libyaml takes quadratic time to detect.
        closing_brackets = content.count(b"]")
        for event in iter(yaml.CSafeLoader(content).get_event, None):
            event_type = type(event)
            if event_type is yaml.ScalarEvent:
                if slot is _AS_KEY and _is_merge_key(event):
                    slot = _AS_MERGE
                    continue
                value = self._scalar(event, slot is _AS_KEY)
            elif event_type is yaml.MappingStartEvent:
                value = self._collection(event, _MAPPING_TAGS, {})
            elif event_type is yaml.SequenceStartEvent:
                value = self._collection(event, _LIST_TAGS, [])
                closing_brackets -= bool(event.flow_style)
                if closing_brackets < 0:
                    raise ValueError(
                        f"a list that is open {_format_line_number(event)} is never closed"
                    )
            elif event_type is yaml.AliasEvent:
                if event.anchor not in self._anchors:
                    raise ValueError(
                        f"the alias {event.anchor} {_format_line_number(event)} is undefined"
                    )
                value = self._anchors[event.anchor]
            else:
                if isinstance(event, yaml.CollectionEndEvent):
                    if merge_sources:
                        self._merge(parent, merge_sources)
                    parent, slot, merge_sources = stack.pop()
                continue

            if slot is _AS_ITEM:
                parent.append(value)
            elif slot is _AS_KEY:
                if not is_scalar(value):
                    raise ValueError(
                        f"the key {_format_line_number(event)} is not a scalar"
                    )
                slot = null_key if value is None else str(value)
            elif slot is _AS_MERGE:
                merge_sources.append(value)
                slot = _AS_KEY
            else:
                parent[slot], slot = value, _AS_KEY
            if isinstance(event, yaml.CollectionStartEvent):
                stack.append((parent, slot, merge_sources))
                parent = value
                slot = _AS_KEY if isinstance(value, dict) else _AS_ITEM
                merge_sources = []
        return documents

    def _merge(self, mapping: dict, merge_sources: list) -> None:
        """Resolve merge keys (``<<``) in place, ordering the merged keys first.

        The mapping's own values take precedence, followed by earlier entries in a merge list.
        """
        source_lists = (
            value if isinstance(value, list) else [value] for value in merge_sources
        )
        combined = {}
        for source in (
            source for sources in source_lists for source in reversed(sources)
        ):
            if not isinstance(source, dict):
                raise ValueError("only mappings can be merged")
            self._budget -= _VALUE_SIZE_OVERHEAD * (len(source) + 1)
            if self._budget < 0:
                raise ValueError("merge keys copy more entries than a task can hold")
            combined |= source
        combined |= mapping
        mapping.clear()
        mapping.update(combined)

    def _anchored(self, event: yaml.NodeEvent, value: Any) -> Any:
        if event.anchor in self._anchors:
            raise ValueError(
                f"the anchor {event.anchor} is defined again {_format_line_number(event)}"
            )
        self._anchors[event.anchor] = value
        return value

    def _collection(
        self,
        event: yaml.CollectionStartEvent,
        allowed_tags: tuple,
        container: list | dict,
    ) -> Any:
        if event.tag not in allowed_tags:
            raise ValueError(f"unknown tag {event.tag} {_format_line_number(event)}")
        return container if event.anchor is None else self._anchored(event, container)

    def _scalar(self, event: yaml.ScalarEvent, is_key: bool) -> Any:
        text = event.value
        if is_key and text == "=":
            value = text
        elif not event.implicit[0]:
            value = self._tagged(event.tag, text)
        elif len(text) <= _MAX_CACHED_SCALAR_LENGTH:
            value = self._short_plain(text)
        else:
            value = self._plain(text)
        return value if event.anchor is None else self._anchored(event, value)

    def _plain(self, text: str) -> Any:
        return self._tagged(
            self._types.resolve(yaml.ScalarNode, text, (True, False)), text
        )

    def _tagged(self, tag: str | None, text: str) -> Any:
        if tag in _TEXT_TAGS:
            return text
        if (
            tag not in self._types.yaml_constructors
            or tag in _MAPPING_TAGS + _LIST_TAGS
        ):
            raise ValueError(f"unknown tag {tag} on a scalar")
        return self._types.yaml_constructors[tag](
            self._types, yaml.ScalarNode(tag, text)
        )


def _is_merge_key(event: yaml.ScalarEvent) -> bool:
    return event.value == "<<" and event.implicit[0] or event.tag == _MERGE_TAG


def _format_line_number(event: yaml.Event) -> str:
    return f"on line {event.start_mark.line + 1}"


def decode_files(
    files: DataFrame,
    decode_fn: Callable[[YamlDocumentReader, bytes], dict],
    decoded_schema: StructType,
) -> DataFrame:
    """Replace ``file_bytes`` with the ``decoded_schema`` columns produced by ``decode_fn``."""
    passthrough_fields = [field for field in files.schema if field.name != "file_bytes"]
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.set_int_max_str_digits(0)
        reader = YamlDocumentReader()
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_PER_PARTITION):
                chunk = batch.slice(start, FILES_PER_PARTITION)
                rows = [
                    decode_fn(reader, content)
                    for content in chunk["file_bytes"].to_pylist()
                ]
                decoded = pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                yield pa.record_batch(
                    chunk.select(passthrough_names).columns + decoded.columns,
                    passthrough_names + arrow_schema.names,
                )

    return ensure_parallelism(files, "file_path").mapInArrow(
        decode_batches, StructType([*passthrough_fields, *decoded_schema])
    )
