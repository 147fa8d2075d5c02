"""Validate write requests against a catalog and determine their outcomes.

A request's ``outcome`` is the first that applies of 'invalid', 'not_found', 'wrong_parent' and
'duplicate', or else 'ok'. Outcomes are computed from ids and names only; the text and cast list
columns are joined back at the end, so they are shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, IdWatermarks
from reelframe.functions.dates import parse_iso_date
from reelframe.operators.requests import (
    ALL_TYPES,
    CREATE_TYPES,
    DELETE_TYPES,
    IS_INVALID,
    REQUEST_KINDS,
    deduplicate_requests,
    is_type_sql,
    get_types_using_column,
)
from reelframe.plans.joins import skew_join, prefilter_by_keys
from reelframe.plans.merging import union_all
from reelframe.plans.numbering import number_rows_per_group
from reelframe.plans.parallel import run_concurrently
from reelframe.plans.staging import freeze_measured, stage_with_metrics
from reelframe.schemas import ID_COLUMNS, TABLES
from reelframe.session import overriding
from reelframe.sources.tables import conform_to_schema

# The id column of each table that a request can target.
_TARGET_ID_COLUMNS = {
    kind.table: ID_COLUMNS[kind.table] for kind in REQUEST_KINDS.values()
}

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _case_by_type_sql(expr_for_type: Callable[[str], str | None]) -> str:
    """Build a SQL CASE on request type that is null for types without an expression."""
    cases = (
        f"WHEN '{name}' THEN {expr_for_type(name)}"
        for name in ALL_TYPES
        if expr_for_type(name)
    )
    return f"CASE request_type {' '.join(cases)} END"


def references_row_sql(id_column: str) -> str:
    """Build a SQL predicate for requests whose target or parent row is given by ``id_column``."""
    return is_type_sql(
        name for name, kind in REQUEST_KINDS.items() if id_column in kind.required
    )


_TABLE_NAME_SQL = _case_by_type_sql(lambda name: f"'{REQUEST_KINDS[name].table}'")
_TARGET_ID_SQL = _case_by_type_sql(
    lambda name: (
        None if name in CREATE_TYPES else _TARGET_ID_COLUMNS[REQUEST_KINDS[name].table]
    )
)
_CREATE_COUNTS = {
    REQUEST_KINDS[name].table: f"count_if(request_type = '{name}')"
    for name in CREATE_TYPES
}


def _title_key_sql(title: str) -> str:
    return f"'title/' || {title}"


def _song_key_sql(movie_id: str, song_name: str) -> str:
    """Build SQL for a song's unique key. It is null without a movie, so orphans never conflict."""
    return f"string({movie_id}) || '/' || {song_name}"


def _resolve_targets(
    catalog: Catalog, requests: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Return one narrow row per request, joined to the catalog rows that it references.

    ``problem`` is the rejection reason so far, and ``name_key`` the requested unique name, if any.
    """
    request_keys = deduplicate_requests(
        requests.selectExpr(
            "seq",
            "request_type",
            *_TARGET_ID_COLUMNS.values(),
            f"{IS_INVALID} AS invalid",
            *(
                f"if({is_type_sql(get_types_using_column(name))}, {name}, NULL) AS {name}"
                for name in ("movie_name", "song_name")
            ),
        )
    )
    lookup_exprs = {
        "movies": "struct(movie_name) AS movie",
        "songs": "struct(movie_id, song_name) AS song",
        "commentaries": "struct(movie_id, song_id) AS commentary",
    }
    resolved = request_keys
    for table, key in _TARGET_ID_COLUMNS.items():
        lookup = catalog.table(table).selectExpr(key, lookup_exprs[table])
        types_using_key = set(types) & set(get_types_using_column(key))
        resolved = skew_join(
            resolved,
            (
                prefilter_by_keys(lookup, request_keys, key)
                if types_using_key
                else lookup.limit(0)
            ),
            key,
            "left",
        )
    song_movie_id = "if(request_type = 'create_song', movie_id, song.movie_id)"
    return resolved.selectExpr(
        "*",
        f"{_TABLE_NAME_SQL} AS table_name",
        f"{_TARGET_ID_SQL} AS target_id",
        f"coalesce({_title_key_sql('movie_name')}, {_song_key_sql(song_movie_id, 'song_name')}) AS name_key",
        f"""CASE WHEN invalid THEN 'invalid'
                 WHEN {references_row_sql("movie_id")} AND movie IS NULL
                   OR {references_row_sql("song_id")} AND song IS NULL
                   OR {references_row_sql("commentary_id")} AND commentary IS NULL THEN 'not_found'
                 WHEN request_type = 'create_commentary' AND song_id IS NOT NULL
                  AND NOT song.movie_id <=> movie_id THEN 'wrong_parent'
            END AS problem""",
    )


def get_existing_name_keys(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return ``table_name``, ``target_id`` and ``name_key`` of potentially conflicting rows."""
    titles = prefilter_by_keys(catalog.movies, requests, "movie_name").selectExpr(
        "'movies' AS table_name",
        "movie_id AS target_id",
        f"{_title_key_sql('movie_name')} AS name_key",
    )
    songs = prefilter_by_keys(catalog.songs, requests, "song_name").selectExpr(
        "'songs' AS table_name",
        "song_id AS target_id",
        f"{_song_key_sql('movie_id', 'song_name')} AS name_key",
    )
    return titles.unionByName(songs).filter("name_key IS NOT NULL")


def settle_at_once(addressed: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve conflicts by evaluating every request against the pre-batch catalog snapshot.

    An existing name stays reserved even if its row is being renamed. When requests compete for an
    unused name, it goes to the row of the lowest ``seq``. When several delete the same row, only
    the lowest ``seq`` succeeds.
    """
    name_unchanged = """request_type = 'patch_movie' AND movie_name = movie.movie_name
                    OR request_type = 'patch_song' AND song_name = song.song_name"""
    candidates = addressed.selectExpr(
        "seq",
        "problem",
        f"{is_type_sql(DELETE_TYPES)} AS deletes",
        f"if({is_type_sql(DELETE_TYPES)}, NULL, target_id) AS renamed_id",
        f"""CASE WHEN problem IS NOT NULL OR {name_unchanged} THEN NULL
                 WHEN {is_type_sql(DELETE_TYPES)} THEN request_type || '/' || target_id
                 ELSE name_key
            END AS prize""",
    )
    existing_keys = names.selectExpr("name_key AS prize", "true AS taken")
    first_requests = (
        candidates.filter("prize IS NOT NULL")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("prize")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("min_by(renamed_id, seq) AS first_renamed_id"),
            F.expr("any(taken) AS taken"),
        )
        .filter("taken IS NULL")
    )
    return skew_join(candidates, first_requests, "prize", "left").selectExpr(
        "seq",
        """CASE WHEN problem IS NOT NULL THEN problem
                WHEN prize IS NULL OR seq = first_seq OR renamed_id = first_renamed_id THEN 'ok'
                WHEN deletes THEN 'not_found'
                ELSE 'duplicate'
           END AS outcome""",
    )


def _skip_referenced_ids(
    requests: DataFrame, metrics: dict[str, Any], watermarks: IdWatermarks
) -> IdWatermarks:
    """Return the lowest watermarks at which the batch's new ids avoid every referenced id.

    A request for an id above the watermark is 'not_found' and must not appear to refer to a new
    row. Ids are bucketed by the size of the required id range, so a large enough gap can only lie
    between adjacent buckets.
    """
    unknown_ids = [
        requests.filter(f"{key} > {watermarks[table]}").selectExpr(
            f"'{table}' AS table_name",
            f"{metrics[table]}L AS needed",
            f"explode(array({key}, {watermarks[table]}L)) AS id",
        )
        for table, key in _TARGET_ID_COLUMNS.items()
        if metrics[table] and (metrics[key] or 0) > watermarks[table]
    ]
    if not unknown_ids:
        return watermarks
    buckets = (
        union_all(unknown_ids)
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy("table_name", "needed", F.expr("id DIV needed - ahead"))
        .agg(
            F.expr("max(if(ahead = 0, id, NULL)) AS last"),
            F.expr("min(if(ahead = 1, id, NULL)) AS next"),
        )
    )
    gap_starts = (
        buckets.filter("coalesce(next - last > needed, true)")
        .groupBy("table_name")
        .min("last")
    )
    return {**watermarks, **dict(gap_starts.collect())}


def _allocate_ids(
    requests: DataFrame, metrics: dict[str, Any], watermarks: IdWatermarks
) -> tuple[DataFrame, dict[str, int]]:
    creates = requests.filter(is_type_sql(CREATE_TYPES)).select("seq", "table_name")
    create_count = sum(metrics[table] for table in _CREATE_COUNTS)
    ranked = number_rows_per_group(
        creates if create_count else creates.limit(0),
        "table_name",
        ["seq"],
        row_count=create_count,
    )
    watermark_cases = " ".join(
        f"WHEN '{table}' THEN {watermarks[table]}L" for table in _CREATE_COUNTS
    )
    ids = ranked.selectExpr(
        "seq",
        "table_name",
        f"CASE table_name {watermark_cases} END + position AS new_id",
    )
    return ids, {
        **watermarks,
        **{table: watermarks[table] + metrics[table] for table in _CREATE_COUNTS},
    }


def assign_ids(
    requests: DataFrame, watermarks: IdWatermarks
) -> tuple[DataFrame, dict[str, int]]:
    """Assign each create its table's next id in ``seq`` order; return the ids and new watermarks.

    As with a database sequence, a create that is later rejected leaves a gap.
    """
    creates = deduplicate_requests(requests.select("seq", "request_type"), CREATE_TYPES)
    materialized_creates, metrics = freeze_measured(
        creates.withColumn("table_name", F.expr(_TABLE_NAME_SQL)), **_CREATE_COUNTS
    )
    return _allocate_ids(materialized_creates, metrics, watermarks)


@dataclass(frozen=True)
class Decisions:
    """A batch of requests with their outcomes.

    Attributes:
        by_type: the ``requests``, partitioned on disk by ``accepted_type``, which is null for
            rejected ones. Most steps need a single type and benefit from partition pruning.
        id_marks: the catalog's id watermarks after allocating ids to the creates.
        accepted_types: the request types with at least one accepted request.
        last_seq: the highest ``seq``, or None if there were no requests.
    """

    by_type: DataFrame
    id_marks: IdWatermarks
    accepted_types: frozenset[str]
    last_seq: int | None

    @property
    def requests(self) -> DataFrame:
        """One row per ``seq`` with its ``outcome`` and a parsed ``release_date``.

        For accepted requests, ``table_name`` and ``row_id`` identify the created or targeted row.
        """
        return self.by_type.drop("accepted_type")

    def accepted(self, *types: str) -> DataFrame:
        """Return the accepted requests of the given types."""
        return self.by_type.filter(F.col("accepted_type").isin(list(types))).drop(
            "accepted_type"
        )

    def rejected(self) -> DataFrame:
        """Return ``seq``, ``request_type`` and ``reason`` for every rejected request."""
        return self.by_type.filter(
            "accepted_type IS NULL AND outcome <> 'ok'"
        ).selectExpr("seq", "request_type", "outcome AS reason")


# Maps the resolved requests and the existing name keys to an ``outcome`` per ``seq``.
ConflictResolver = Callable[[DataFrame, DataFrame], DataFrame]


def decide_requests(
    catalog: Catalog,
    requests: DataFrame,
    types: Sequence[str] | None = None,
    settle: ConflictResolver = settle_at_once,
) -> Decisions:
    """Determine outcomes for all requests, or only the given ``types``. Missing columns are null."""
    requests = conform_to_schema(requests, TABLES["change_requests"])
    if types is not None:
        requests = requests.filter(is_type_sql(types))
    materialize_resolved = partial(
        freeze_measured,
        _resolve_targets(catalog, requests, ALL_TYPES if types is None else types),
        last_seq="max(seq)",
        deletes=f"count_if({is_type_sql(DELETE_TYPES)})",
        named_tables="collect_set(if(name_key IS NULL, NULL, table_name))",
        **_CREATE_COUNTS,
        **{key: f"max({key})" for key in _TARGET_ID_COLUMNS.values()},
    )
    (resolved, metrics), watermarks = run_concurrently(
        catalog.spark, materialize_resolved, lambda: catalog.id_marks
    )
    new_ids, watermarks = _allocate_ids(
        resolved, metrics, _skip_referenced_ids(resolved, metrics, watermarks)
    )
    if metrics["named_tables"] or metrics["deletes"]:
        table_filter = F.col("table_name").isin(metrics["named_tables"])
        outcomes = settle(
            resolved, get_existing_name_keys(catalog, requests).filter(table_filter)
        )
    else:
        outcomes = resolved.selectExpr("seq", "coalesce(problem, 'ok') AS outcome")
    decided = (
        deduplicate_requests(requests)
        .withColumn("release_date", F.expr(parse_iso_date("release_date")))
        .join(outcomes, "seq")
        .join(new_ids.drop("table_name"), "seq", "left")
        .selectExpr(
            "* EXCEPT (new_id)",
            f"{_TABLE_NAME_SQL} AS table_name",
            f"if(outcome = 'ok', coalesce(new_id, {_TARGET_ID_SQL}), NULL) AS row_id",
            "if(outcome = 'ok', request_type, NULL) AS accepted_type",
        )
    )
    # Spark sorts a task's rows by the partition column unless the concurrent writer limit exceeds
    # the number of output partitions.
    num_output_partitions = len(ALL_TYPES) + 1
    with overriding(
        decided.sparkSession, _MAX_WRITERS_SETTING, num_output_partitions + 1
    ):
        decided, write_metrics = stage_with_metrics(
            decided, partition_by="accepted_type", types="collect_set(accepted_type)"
        )
    return Decisions(
        decided, watermarks, frozenset(write_metrics["types"]), metrics["last_seq"]
    )
