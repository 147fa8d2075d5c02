"""The nine write request types and the validation rules that need only the request itself."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelframe.functions.dates import parse_iso_date
from reelframe.schemas import COMMENTARY_FIELDS, MAX_LENGTHS, MOVIE_FIELDS, SONG_FIELDS


class RequestKind(NamedTuple):
    table: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()


REQUEST_KINDS = {
    "create_movie": RequestKind(
        "movies", ("movie_name",), (*MOVIE_FIELDS[1:], "cast_names")
    ),
    "create_song": RequestKind("songs", ("movie_id", *SONG_FIELDS)),
    "create_commentary": RequestKind(
        "commentaries", ("movie_id", *COMMENTARY_FIELDS), ("song_id",)
    ),
    "patch_movie": RequestKind("movies", ("movie_id",), (*MOVIE_FIELDS, "cast_names")),
    "patch_song": RequestKind("songs", ("song_id",), SONG_FIELDS),
    "patch_commentary": RequestKind(
        "commentaries", ("commentary_id",), COMMENTARY_FIELDS
    ),
    "delete_movie": RequestKind("movies", ("movie_id",)),
    "delete_song": RequestKind("songs", ("song_id",)),
    "delete_commentary": RequestKind("commentaries", ("commentary_id",)),
}

ALL_TYPES = tuple(REQUEST_KINDS)
CREATE_TYPES = tuple(name for name in ALL_TYPES if name.startswith("create_"))
DELETE_TYPES = tuple(name for name in ALL_TYPES if name.startswith("delete_"))


def is_type_sql(types: Iterable[str]) -> str:
    """Return a SQL predicate that checks whether ``request_type`` is one of ``types``."""
    quoted_types = ", ".join(f"'{name}'" for name in types)
    return f"request_type IN ({quoted_types})" if quoted_types else "false"


def get_types_using_column(column: str) -> list[str]:
    """Return the request types that read ``column``; all other types ignore it."""
    return [
        name
        for name, kind in REQUEST_KINDS.items()
        if column in kind.required + kind.optional
    ]


def deduplicate_requests(
    requests: DataFrame, types: Iterable[str] | None = None
) -> DataFrame:
    """Deduplicate redelivered requests by ``seq``, optionally filtering to ``types`` first."""
    filtered = requests if types is None else requests.filter(is_type_sql(types))
    return filtered.dropDuplicates(["seq"])


class ValidationRule(NamedTuple):
    column: str
    name: str
    broken_if: str


def _build_field_rules() -> list[ValidationRule]:
    required_columns = dict.fromkeys(
        column for kind in REQUEST_KINDS.values() for column in kind.required
    )
    rules = [
        ValidationRule("request_type", "bad_value", f"NOT {is_type_sql(ALL_TYPES)}")
    ]
    for column in required_columns:
        required_by = (
            name for name, kind in REQUEST_KINDS.items() if column in kind.required
        )
        rules.append(
            ValidationRule(
                column, "missing", f"{is_type_sql(required_by)} AND {column} IS NULL"
            )
        )
    malformed_conditions = {
        "release_date": f"{parse_iso_date('release_date')} IS NULL",
        "cast_names": "size(array_compact(cast_names)) < size(cast_names)",
    }
    for column, condition in malformed_conditions.items():
        is_applicable = (
            f"{is_type_sql(get_types_using_column(column))} AND {column} IS NOT NULL"
        )
        rules.append(
            ValidationRule(column, "bad_value", f"{is_applicable} AND {condition}")
        )
    return rules


class LengthCheck(NamedTuple):
    column: str
    length: str
    limit: int


def _build_length_checks() -> list[LengthCheck]:
    length_specs = {
        column: (f"length({column})", limit)
        for column, limit in MAX_LENGTHS.items()
        if get_types_using_column(column)
    }
    max_name_length_sql = "array_max(transform(cast_names, name -> length(name)))"
    length_specs["cast_names"] = (max_name_length_sql, MAX_LENGTHS["cast_name"])
    return [
        LengthCheck(
            column,
            f"if({is_type_sql(get_types_using_column(column))}, {length_sql}, NULL)",
            limit,
        )
        for column, (length_sql, limit) in length_specs.items()
    ]


FIELD_RULES = _build_field_rules()
LENGTH_CHECKS = _build_length_checks()

# SQL predicate that is true if a request violates any field rule or length limit. Never null.
IS_INVALID = "coalesce({}, false)".format(
    " OR ".join(
        [f"({rule.broken_if})" for rule in FIELD_RULES]
        + [f"{check.length} > {check.limit}" for check in LENGTH_CHECKS]
    )
)
