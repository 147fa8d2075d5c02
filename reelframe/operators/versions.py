"""Catalog change tracking: diffs between two catalog versions and per-movie version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.operators.decisions import Decisions
from reelframe.operators.listings import cast_names
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import union_all
from reelframe.plans.numbering import HOT_GROUP_THRESHOLD, number_rows_after
from reelframe.plans.staging import stage
from reelframe.schemas import MOVIE_FIELDS, PRIMARY_KEYS

MOVIE_REQUEST_TYPES = ("create_movie", "patch_movie", "delete_movie")

# The column used as the human-readable label for each table's rows.
_LABEL_COLUMNS = {
    "movies": "movie_name",
    "cast_members": "cast_name",
    "songs": "song_name",
    "commentaries": "commentary_text",
}

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _diff_by_key(
    combined_df: DataFrame, key_cols: list[str], value_sql: str
) -> DataFrame:
    """Return the ``old`` and ``new`` values of ``value_sql`` per added, removed or changed key."""
    # The versions come from separate scans, so map-side aggregation would not reduce the shuffle.
    grouped = (
        combined_df.dropna(subset=key_cols).repartition(*key_cols).groupBy(*key_cols)
    )
    compared_df = grouped.agg(
        F.expr(f"first({value_sql}) FILTER (WHERE is_old) AS old"),
        F.expr(f"first({value_sql}) FILTER (WHERE NOT is_old) AS new"),
        F.expr(f"min({value_sql}) <> max({value_sql}) AS varies"),
    )
    return compared_df.filter("old IS NULL OR new IS NULL OR varies").drop("varies")


def table_differences(before: Catalog, after: Catalog, table: str) -> DataFrame:
    """Return the key, ``change_type``, ``changed_columns``, ``old`` and ``new`` per changed row.

    Rows are matched on primary key, duplicate link rows count once, and comparisons are null-safe.
    Narrow rows are compared in full, with one scan of each version. Commentaries are compared by
    digest first, to avoid shuffling all the text when only a few rows changed.
    """
    key_cols = list(PRIMARY_KEYS[table])
    columns = before.table(table).columns
    old_df = before.table(table).withColumn("is_old", F.lit(True))
    combined_df = old_df.unionByName(
        after.table(table).withColumn("is_old", F.lit(False))
    )
    if table == "commentaries":
        digest = F.unhex(
            F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS), 256)
        )
        digests_df = combined_df.select(*key_cols, "is_old", digest.alias("digest"))
        combined_df = combined_df.join(
            stage(_diff_by_key(digests_df, key_cols, "digest").select(*key_cols)),
            key_cols,
        )

    changed_columns_sql = ", ".join(
        f"if(old IS NULL OR new IS NULL OR old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(columns)
    )
    return _diff_by_key(
        combined_df, key_cols, f"struct({', '.join(columns)})"
    ).selectExpr(
        *key_cols,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        " AS change_type",
        f"array_compact(array({changed_columns_sql})) AS changed_columns",
        "old",
        "new",
    )


def label_differences(
    before: Catalog, after: Catalog, diffs_by_table: dict[str, DataFrame]
) -> DataFrame:
    """Union the table diffs, adding ``label``, ``movie_name`` and ``row_id`` (null for new IDs).

    Names are looked up in ``after``, or in ``before`` for deletes.
    """

    def normalize_diff(table: str) -> DataFrame:
        diff_df = diffs_by_table[table].selectExpr("*", "coalesce(new, old) AS row")
        return diff_df.selectExpr(
            f"'{table}' AS table_name",
            "change_type",
            f"{PRIMARY_KEYS[table][0]} AS row_id",
            (
                f"row.{_LABEL_COLUMNS[table]} AS label"
                if table in _LABEL_COLUMNS
                else "string(NULL) AS label"
            ),
            "bigint(NULL) AS movie_id" if table == "cast_members" else "row.movie_id",
            "row.cast_id" if table == "movie_cast" else "bigint(NULL) AS cast_id",
            "changed_columns",
        )

    df = union_all(list(map(normalize_diff, diffs_by_table)))
    for version, catalog in (("old", before), ("new", after)):
        titles_df = catalog.movies.selectExpr(
            "movie_id", f"movie_name AS {version}_title"
        )
        actors_df = catalog.cast_members.selectExpr(
            "cast_id", f"cast_name AS {version}_actor"
        )
        df = skew_join(
            skew_join(df, titles_df, "movie_id", "left"), actors_df, "cast_id", "left"
        )
    is_new_sql = """if(table_name = 'movie_cast', old_title IS NULL AND new_title IS NOT NULL,
                   change_type = 'insert')"""
    return df.selectExpr(
        "table_name",
        "change_type",
        f"if({is_new_sql}, NULL, row_id) AS row_id",
        "coalesce(label, if(change_type = 'delete', old_actor, new_actor)) AS label",
        "if(change_type = 'delete', old_title, new_title) AS movie_name",
        "changed_columns",
    )


def build_movie_history(
    catalog: Catalog, decisions: Decisions, block_requests: int = HOT_GROUP_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history with a version per stored movie and per accepted create or patch.

    Stored movies have a null ``from_seq``. ``to_seq`` and ``ended_by`` identify the movie's next
    accepted request. The request log may be heavily skewed towards one movie, so it is split into
    blocks and values are forward-filled both within and across blocks.
    """
    fields = (*MOVIE_FIELDS, "cast_names")
    requests_df = decisions.accepted(*MOVIE_REQUEST_TYPES).selectExpr(
        "row_id AS movie_id", "seq", "struct(seq, request_type) AS request", *fields
    )
    requests_df, _ = number_rows_after(requests_df, ["seq"], "turn", 0)
    snapshot_df = catalog.movies.join(cast_names(catalog), "movie_id", "left")
    events_df = snapshot_df.selectExpr("movie_id", *fields, "-1L AS block").unionByName(
        requests_df.selectExpr(
            "* EXCEPT (turn)", f"turn DIV {block_requests} AS block"
        ),
        allowMissingColumns=True,
    )

    movie_window = "OVER (PARTITION BY movie_id ORDER BY block)"
    last_values = (
        F.expr(f"max_by({f}, coalesce(seq, 0)) FILTER (WHERE {f} IS NOT NULL) AS {f}")
        for f in fields
    )
    boundaries_df = events_df.groupBy("movie_id", "block").agg(
        F.expr("min(request) AS request"), *last_values
    )
    boundaries_df = boundaries_df.selectExpr(
        "movie_id",
        "block",
        f"lead(request) {movie_window} AS later_request",
        *(
            f"lag({field}) IGNORE NULLS {movie_window} AS earlier_{field}"
            for field in fields
        ),
    )

    block_window = "OVER (PARTITION BY movie_id, block ORDER BY seq)"
    versions_df = events_df.join(boundaries_df, ["movie_id", "block"]).selectExpr(
        "movie_id",
        "request",
        f"coalesce(lead(request) {block_window}, later_request) AS following",
        *(
            f"coalesce(last({f}) IGNORE NULLS {block_window}, earlier_{f}) AS {f}"
            for f in fields
        ),
    )
    cast_list_sql = "array_join(sort_array(array_distinct(cast_names)), ', ')"
    return versions_df.filter("NOT request.request_type <=> 'delete_movie'").selectExpr(
        "movie_id",
        "request.seq AS from_seq",
        "following.seq AS to_seq",
        "following.request_type AS ended_by",
        *MOVIE_FIELDS,
        f"if(size(cast_names) > 0, {cast_list_sql}, NULL) AS cast_list",
    )
