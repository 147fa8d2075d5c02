"""Build the changes to the five catalog tables from accepted write requests.

Creates are applied first, then patches, then deletes. Cascading deletes also remove rows created in
the same batch.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, IdWatermarks, add_created_at
from reelframe.operators.decisions import Decisions
from reelframe.operators.documents import with_existing_cast_id
from reelframe.operators.listings import cast_names
from reelframe.operators.summaries import with_child_counts
from reelframe.plans.joins import skew_join, prefilter_by_keys
from reelframe.plans.merging import (
    TableChange,
    last_per_key,
    last_non_null_per_key,
    find_matching_ids,
    union_all,
)
from reelframe.plans.numbering import number_rows_after
from reelframe.plans.parallel import run_concurrently
from reelframe.plans.staging import stage
from reelframe.schemas import (
    BIGINT,
    CATALOG_TABLES,
    COMMENTARY_FIELDS,
    ID_COLUMNS,
    MOVIE_FIELDS,
    SONG_FIELDS,
    STRING,
    struct_of,
)
from reelframe.sources.tables import conform_to_schema, empty_table


class _EntitySpec(NamedTuple):
    """A table's entity name, as used in request types, and its patchable fields."""

    noun: str
    fields: tuple[str, ...]


_ENTITY_SPECS = {
    "movies": _EntitySpec("movie", MOVIE_FIELDS),
    "songs": _EntitySpec("song", SONG_FIELDS),
    "commentaries": _EntitySpec("commentary", COMMENTARY_FIELDS),
}

_AFFECTED_ROWS_SCHEMA = struct_of(
    seq=BIGINT, request_type=STRING, table_name=STRING, row_id=BIGINT, row=STRING
)


class ChangeSet(NamedTuple):
    """The changes for each affected table, and the catalog's id watermarks after applying them."""

    changes: dict[str, TableChange]
    id_marks: IdWatermarks


def _has_accepted_requests(decisions: Decisions, operation: str, table: str) -> bool:
    return f"{operation}_{_ENTITY_SPECS[table].noun}" in decisions.accepted_types


def _get_accepted_requests(
    decisions: Decisions, operation: str, table: str
) -> DataFrame:
    """Return the accepted requests of one type, with ``row_id`` copied to the table's id column."""
    requests = decisions.accepted(f"{operation}_{_ENTITY_SPECS[table].noun}")
    return requests.withColumn(ID_COLUMNS[table], F.col("row_id"))


def _resolve_delete_keys(
    catalog: Catalog, decisions: Decisions
) -> dict[str, tuple[list[DataFrame], DataFrame]]:
    """Map each table affected by deletes to its delete key sets and the stored ids to delete.

    The stored ids use a single key column. Cascades are resolved on ids alone, so that full rows
    are joined only once.
    """
    cascade_keys: list[DataFrame] = []
    deletes_by_table = {}
    for table in _ENTITY_SPECS:
        key, table_keys = ID_COLUMNS[table], []
        if _has_accepted_requests(decisions, "delete", table):
            table_keys = [
                _get_accepted_requests(decisions, "delete", table).select(key)
            ]
        if cascade_keys:
            table_keys = [
                stage(
                    find_matching_ids(
                        catalog.table(table), key, cascade_keys + table_keys
                    )
                )
            ]
        if table_keys:
            cascade_keys = cascade_keys + table_keys
            deletes_by_table[table] = cascade_keys, table_keys[0]
    if "movies" in deletes_by_table:
        deletes_by_table["movie_cast"] = deletes_by_table["movies"]
    return deletes_by_table


def _get_accepted_cast_lists(decisions: Decisions) -> DataFrame:
    return (
        decisions.accepted("create_movie", "patch_movie")
        .filter("cast_names IS NOT NULL")
        .selectExpr(
            "row_id AS movie_id", "seq", "array_distinct(cast_names) AS cast_names"
        )
    )


def _build_cast_change_set(catalog: Catalog, decisions: Decisions) -> ChangeSet:
    """Insert new names from all accepted cast lists, and link each movie to its latest cast."""
    if not decisions.accepted_types & {"create_movie", "patch_movie"}:
        return ChangeSet({}, decisions.id_marks)
    cast_lists = _get_accepted_cast_lists(decisions)
    exploded_names = cast_lists.selectExpr("seq", "explode(cast_names) AS cast_name")
    names = with_existing_cast_id(
        catalog, exploded_names.groupBy("cast_name").agg(F.expr("min(seq) AS seq"))
    )
    new_members, last_id = number_rows_after(
        names.filter("cast_id IS NULL"),
        ["seq", "cast_name"],
        "cast_id",
        decisions.id_marks["cast_members"],
    )
    latest_credits = last_per_key(cast_lists, "movie_id", "seq").selectExpr(
        "movie_id", "explode(cast_names) AS cast_name"
    )
    links = skew_join(
        with_existing_cast_id(catalog, latest_credits),
        new_members.selectExpr("cast_name", "cast_id AS drawn_id"),
        "cast_name",
        "left",
    ).selectExpr("movie_id", "coalesce(cast_id, drawn_id) AS cast_id")
    link_delete_keys = (
        [cast_lists.select("movie_id").distinct()]
        if "patch_movie" in decisions.accepted_types
        else []
    )
    return ChangeSet(
        {
            "cast_members": TableChange(inserts=new_members),
            "movie_cast": TableChange(inserts=links, deletes=link_delete_keys),
        },
        {**decisions.id_marks, "cast_members": last_id},
    )


def build_change_set(
    catalog: Catalog, decisions: Decisions, batch_time: datetime
) -> ChangeSet:
    """Build the changes that the accepted requests make to the catalog they were validated against.

    Each patched field takes its non-null value with the highest ``seq``. New movies and
    commentaries get ``batch_time`` as ``created_at``. Patches never change ``created_at`` or ids.
    """
    (changes, id_watermarks), deletes_by_table = run_concurrently(
        catalog.spark,
        lambda: _build_cast_change_set(catalog, decisions),
        lambda: _resolve_delete_keys(catalog, decisions),
    )
    for table, (_, fields) in _ENTITY_SPECS.items():
        change_kwargs = {}
        if _has_accepted_requests(decisions, "create", table):
            create_requests = _get_accepted_requests(decisions, "create", table)
            change_kwargs["inserts"] = add_created_at(create_requests, batch_time)
        if _has_accepted_requests(decisions, "patch", table):
            patch_requests = _get_accepted_requests(decisions, "patch", table)
            change_kwargs["patches"] = last_non_null_per_key(
                patch_requests, ID_COLUMNS[table], fields, "seq"
            )
        if change_kwargs:
            changes[table] = TableChange(**change_kwargs)
    for table, delete_keys in deletes_by_table.items():
        changes[table] = changes.get(table, TableChange()).then_deleting(*delete_keys)
    return ChangeSet(changes, id_watermarks)


def _with_final_cast(
    catalog: Catalog, decisions: Decisions, movies: DataFrame
) -> DataFrame:
    """Add ``cast_names`` from each movie's latest accepted list, falling back to its stored cast."""
    requests = decisions.accepted("create_movie", "patch_movie", "delete_movie")
    affected_movie_ids = requests.selectExpr("row_id AS movie_id")
    latest_cast_lists = last_per_key(
        _get_accepted_cast_lists(decisions), "movie_id", "seq"
    )
    return (
        movies.join(
            cast_names(catalog, affected_movie_ids.distinct()), "movie_id", "left"
        )
        .join(
            latest_cast_lists.selectExpr("movie_id", "cast_names AS listed"),
            "movie_id",
            "left",
        )
        .withColumn(
            "cast_names", F.expr("sort_array(coalesce(listed, cast_names, array()))")
        )
        .drop("listed")
    )


def affected_rows(
    catalog: Catalog, decisions: Decisions, changes: dict[str, TableChange]
) -> DataFrame:
    """Return each accepted request's target row as JSON, after creates and patches but before deletes.

    Movie rows include ``cast_names``.
    """
    result_dfs = [empty_table(catalog.spark, _AFFECTED_ROWS_SCHEMA)]
    for table, (entity, _) in _ENTITY_SPECS.items():
        request_types = [
            name for name in sorted(decisions.accepted_types) if name.endswith(entity)
        ]
        if not request_types:
            continue
        key, change = ID_COLUMNS[table], changes[table]
        requests = decisions.accepted(*request_types).selectExpr(
            "seq", "request_type", "table_name", "row_id"
        )
        existing_rows = prefilter_by_keys(
            catalog.table(table), requests.selectExpr(f"row_id AS {key}"), key
        )
        rows = (
            TableChange(patches=change.patches).apply(existing_rows).drop("created_at")
        )
        if _has_accepted_requests(decisions, "create", table):
            create_requests = _get_accepted_requests(decisions, "create", table)
            rows = rows.unionByName(
                conform_to_schema(create_requests, CATALOG_TABLES[table]).drop(
                    "created_at"
                )
            )
        if table == "movies":
            rows = _with_final_cast(catalog, decisions, rows)
        row_structs = rows.selectExpr(f"{key} AS row_id", "struct(*) AS row")
        result_dfs.append(
            skew_join(requests, row_structs, "row_id").withColumn(
                "row", F.to_json("row", {"ignoreNullFields": "false"})
            )
        )
    return union_all(result_dfs)


def with_request_counts(df: DataFrame, key: str, decisions: Decisions) -> DataFrame:
    """Add the counts of ``applied`` and ``rejected`` requests that reference each row."""
    counts = decisions.requests.groupBy(key).agg(
        F.expr("count_if(outcome = 'ok') AS applied"),
        F.expr("count_if(outcome <> 'ok') AS rejected"),
    )
    return df.join(counts, key, "left").fillna(0, ["applied", "rejected"])


def count_cascade_deletes(catalog: Catalog, decisions: Decisions) -> DataFrame:
    """Count the cast links, songs and commentaries removed by each ``delete_movie`` request.

    If one delete cascades to a commentary through its movie and another through its song, the
    commentary is attributed to the request with the lower ``seq``.
    """
    deletes = decisions.accepted("delete_movie").select("movie_id", "seq")
    songs = skew_join(catalog.songs, deletes, "movie_id")
    commentary_delete_seqs = skew_join(
        skew_join(catalog.commentaries, deletes, "movie_id", "left"),
        songs.selectExpr("song_id", "seq AS song_seq"),
        "song_id",
        "left",
    ).selectExpr("least(seq, song_seq) AS seq")
    commentary_counts = (
        commentary_delete_seqs.dropna()
        .groupBy("seq")
        .agg(F.expr("count(*) AS commentaries"))
    )
    links = prefilter_by_keys(catalog.movie_cast, deletes, "movie_id")
    child_counts = with_child_counts(deletes, cast_links=links, songs=songs).drop(
        "movie_id"
    )
    requests = decisions.requests.filter("request_type = 'delete_movie'")
    return (
        requests.select("seq", "movie_id", "outcome")
        .join(child_counts, "seq", "left")
        .join(commentary_counts, "seq", "left")
        .fillna(0, ["cast_links", "songs", "commentaries"])
    )
