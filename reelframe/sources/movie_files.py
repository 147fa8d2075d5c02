"""Decode and encode movie YAML files, each with one movie's multilingual commentaries of one type.

::

    metadata: {movie_name: T, release_date: 4 March 1971, director: D, producer: P,
               music_director: M, lyricist: L, cast: [A, B]}
    commentary_type: short
    songs_order: [S1, S2]
    commentaries:
      English: {T: movie text, S1: flat song text}
      French: {T: movie text, songs: {S2: nested song text}}

The first value of a language block is the movie's text, so blocks are decoded to arrays rather
than maps to preserve their order.
"""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from reelframe.functions.dates import format_long_date, parse_long_date
from reelframe.functions.paths import is_yaml
from reelframe.functions.yaml_text import (
    encode_document,
    format_mapping_entry,
    lines,
    indented_newline,
    quote_string,
)
from reelframe.schemas import (
    CREW_FIELDS,
    MAX_LENGTHS,
    MOVIE_FIELDS,
    STRING,
    STRING_ARRAY,
    struct_of,
)
from reelframe.sources.yaml_values import (
    YamlDocumentReader,
    UnreadableYamlError,
    decode_files,
    is_scalar,
    scalar_to_text,
)

_ENTRY_SCHEMA = struct_of(key=STRING, text=STRING, nested=BooleanType())
_DOCUMENT_SCHEMA = struct_of(
    **dict.fromkeys(MOVIE_FIELDS, STRING),
    cast_names=STRING_ARRAY,
    commentary_type=STRING,
    songs_order=STRING_ARRAY,
    commentaries=ArrayType(
        struct_of(language=STRING, entries=ArrayType(_ENTRY_SCHEMA))
    ),
)
_DECODED_SCHEMA = StructType(
    [*struct_of(reason=STRING, message=STRING), *_DOCUMENT_SCHEMA]
)

DOCUMENT_COLUMNS = tuple(_DOCUMENT_SCHEMA.names)

# Required top-level and metadata keys, and the key that holds nested song texts.
_ROOT_KEYS = ("metadata", "commentary_type", "songs_order", "commentaries")
_METADATA_KEYS = (*MOVIE_FIELDS, "cast")
NESTED_SONGS_KEY = "songs"

# Maps each length-limited column to a SQL expression for the document values loaded into it.
_LENGTH_LIMITED_VALUES = {
    **{
        column: f"array({column})"
        for column in ("movie_name", *CREW_FIELDS, "commentary_type")
    },
    "cast_name": "cast_names",
    "song_name": "songs_order",
    "language": "commentaries.language",
}


class _StructureError(ValueError):
    pass


class _SizeLimitError(ValueError):
    pass


def _require_mapping(value: Any, what: str, required_keys: Iterable[str] = ()) -> dict:
    if not isinstance(value, dict):
        raise _StructureError(f"{what} is not a mapping")
    if missing_keys := [key for key in required_keys if key not in value]:
        raise _StructureError(f"{what} lacks {', '.join(missing_keys)}")
    return value


def _parse_text(value: Any, what: str) -> str:
    if value is None or not is_scalar(value):
        raise _StructureError(f"{what} is null, a list or a mapping")
    return scalar_to_text(value)


def _texts(value: Any, what: str) -> list[str]:
    if not isinstance(value, list):
        raise _StructureError(f"{what} is not a list")
    return [_parse_text(item, f"an element of {what}") for item in value]


def _parse_commentary_entries(block: Any, language: str) -> list[tuple[str, str, bool]]:
    block_label = f"the {language} block"
    _parse_text(
        next(iter(_require_mapping(block, block_label).values()), None),
        f"the first value of {block_label}",
    )
    entry_label = f"a key or text of {block_label}"
    entries = []
    for key, value in block.items():
        is_nested = key == NESTED_SONGS_KEY and isinstance(value, dict)
        for name, text in value.items() if is_nested else [(key, value)]:
            entries.append(
                (
                    _parse_text(name, entry_label),
                    _parse_text(text, entry_label),
                    is_nested,
                )
            )
    return entries


def _decode_movie_file(reader: YamlDocumentReader, raw: bytes) -> dict[str, Any]:
    def parse_with_size_limit(
        parse: Callable[[Any, str], list], value: Any, what: str
    ) -> list:
        parsed = parse(value, what)
        if not reader.affords(value):
            raise _SizeLimitError(
                f"aliases in {what} make the document too large for a task to hold"
            )
        return parsed

    try:
        root = _require_mapping(reader.read(raw), "the document", _ROOT_KEYS)
        metadata = _require_mapping(root["metadata"], "metadata", _METADATA_KEYS)
        release_date = metadata["release_date"]
        return {
            "movie_name": _parse_text(metadata["movie_name"], "movie_name"),
            "release_date": release_date if isinstance(release_date, str) else None,
            **{
                role: _parse_text(metadata[role], role)
                for role in CREW_FIELDS
                if metadata[role] is not None
            },
            "cast_names": parse_with_size_limit(_texts, metadata["cast"], "cast"),
            "commentary_type": _parse_text(root["commentary_type"], "commentary_type"),
            "songs_order": parse_with_size_limit(
                _texts, root["songs_order"], "songs_order"
            ),
            "commentaries": [
                (
                    _parse_text(language, "a language"),
                    parse_with_size_limit(_parse_commentary_entries, block, language),
                )
                for language, block in _require_mapping(
                    root["commentaries"], "commentaries"
                ).items()
            ],
        }
    except UnreadableYamlError as error:
        return {"reason": "unreadable", "message": str(error)}
    except _StructureError as error:
        return {"reason": "shape", "message": str(error)}
    except _SizeLimitError as error:
        return {"reason": "length", "message": str(error)}


def decode_movie_files(files_df: DataFrame) -> DataFrame:
    """Decode each ``.yaml`` file into one row with its document or its rejection ``reason``.

    ``reason`` is null or the first of 'unreadable', 'shape', 'date' and 'length' that applies, and
    ``message`` describes the error. Invalid files never fail the job.
    """
    decoded_df = decode_files(
        files_df.filter(is_yaml()), _decode_movie_file, _DECODED_SCHEMA
    )
    length_checks_sql = " ".join(
        f"""WHEN exists({values_sql}, value -> length(value) > {MAX_LENGTHS[column]})
            THEN '{column} is longer than {MAX_LENGTHS[column]} characters'"""
        for column, values_sql in _LENGTH_LIMITED_VALUES.items()
    )
    checked_df = decoded_df.withColumns(
        {
            "release_date": F.expr(parse_long_date("release_date")),
            "too_long": F.expr(f"CASE {length_checks_sql} END"),
        }
    )
    reason_sql = "CASE WHEN release_date IS NULL THEN 'date' WHEN too_long IS NOT NULL THEN 'length' END"
    message_sql = "if(release_date IS NULL, 'release_date is not a date like 4 March 1971', too_long)"
    return checked_df.withColumns(
        {
            "reason": F.expr(f"coalesce(reason, {reason_sql})"),
            "message": F.expr(f"coalesce(message, {message_sql})"),
        }
    ).drop("too_long")


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded documents that passed validation."""
    return decoded_df.filter("reason IS NULL").drop("reason", "message")


def get_quarantined_files(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the path, reason, message and ``extra_columns`` of files that failed validation."""
    return decoded_df.filter("reason IS NOT NULL").select(
        "file_path", "reason", "message", *extra_columns
    )


def encoded_document() -> Column:
    """Serialize a row's ``DOCUMENT_COLUMNS`` to YAML bytes, with nested song texts last."""

    def format_entries(entries_sql: str, depth: int) -> str:
        return lines(
            entries_sql,
            "entry",
            format_mapping_entry(
                depth, "entry.key", f"' ' || {quote_string('entry.text')}"
            ),
        )

    nested_sql = format_entries("filter(block.entries, entry -> entry.nested)", 3)
    songs_sql = f"{indented_newline(2)} || '{NESTED_SONGS_KEY}:' || {nested_sql}"
    flat_sql = format_entries("filter(block.entries, entry -> NOT entry.nested)", 2)
    block_sql = f"{flat_sql} || if(array_max(block.entries.nested), {songs_sql}, '')"
    metadata_fields = {field: field for field in MOVIE_FIELDS} | {
        "release_date": format_long_date("release_date")
    }
    sql_fragments = [
        "'metadata:'",
        *(
            f"{indented_newline(1)} || '{key}: ' || {quote_string(value)}"
            for key, value in metadata_fields.items()
        ),
        f"{indented_newline(1)} || 'cast: ' || to_json(cast_names)",
        f"{indented_newline(0)} || 'commentary_type: ' || {quote_string('commentary_type')}",
        f"{indented_newline(0)} || 'songs_order: ' || to_json(songs_order)",
        f"{indented_newline(0)} || 'commentaries:' || if(size(commentaries) = 0, ' {{}}', '')",
        lines(
            "commentaries",
            "block",
            format_mapping_entry(1, "block.language", block_sql),
        ),
        indented_newline(0),
    ]
    return F.expr(encode_document(f"concat({', '.join(sql_fragments)})"))
