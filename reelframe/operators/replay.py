"""Compute write log outcomes where each request sees all earlier accepted requests.

The log is never processed sequentially as a whole. A row's deletion point depends only on the
delete requests, so it is computed as an aggregate, which determines every outcome except
'duplicate'. Duplicate detection is handled by ``name_claims``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.operators.decisions import references_row_sql
from reelframe.operators.name_claims import (
    MAX_SLICE_CLAIMS,
    MAX_SEQ,
    find_rejected_claims,
)
from reelframe.operators.requests import (
    DELETE_TYPES,
    is_type_sql,
    get_types_using_column,
)
from reelframe.plans.joins import semi_join, skew_join
from reelframe.plans.staging import freeze, scratch_scope, stage

_ROW_KEY = ["target_id", "table_name"]


def _find_deleted_rows(catalog: Catalog, addressed: DataFrame) -> DataFrame:
    """Return each deleted row with the ``seq`` of the first request to delete it, as ``gone_at``.

    Commentaries deleted only by cascade are omitted; their deletion is inferred from their parents.
    """
    deletes = addressed.filter(f"problem IS NULL AND {is_type_sql(DELETE_TYPES)}")
    deleted_movies = (
        deletes.filter("table_name = 'movies'")
        .groupBy("movie_id")
        .agg(F.expr("min(seq) AS seq"))
    )
    cascaded_songs = skew_join(catalog.songs, deleted_movies, "movie_id").selectExpr(
        "song_id AS target_id", "'songs' AS table_name", "seq"
    )
    all_deletes = deletes.select(*_ROW_KEY, "seq").unionByName(cascaded_songs)
    return stage(all_deletes.groupBy(*_ROW_KEY).agg(F.expr("min(seq) AS gone_at")))


def _flag_deleted_targets(addressed: DataFrame, deleted_rows: DataFrame) -> DataFrame:
    """Update ``problem`` for requests that reference a row deleted earlier in the log."""
    references_commentary = references_row_sql("commentary_id")
    join_keys = {
        "movies": f"""CASE WHEN {references_commentary} THEN commentary.movie_id
                           WHEN {references_row_sql("movie_id")} THEN movie_id END""",
        "songs": f"""CASE WHEN {references_commentary} THEN commentary.song_id
                          WHEN {is_type_sql(get_types_using_column("song_id"))} THEN song_id END""",
        "commentaries": f"if({references_commentary}, commentary_id, NULL)",
    }
    requests = addressed.withColumns(
        {table: F.expr(key) for table, key in join_keys.items()}
    )
    for table in join_keys:
        table_deletes = deleted_rows.filter(f"table_name = '{table}'").selectExpr(
            f"target_id AS {table}", f"gone_at AS {table}_gone_at"
        )
        requests = skew_join(requests, table_deletes, table, "left")
    deleted_at_sql = """least(movies_gone_at, commentaries_gone_at,
                       if(request_type = 'create_commentary', NULL, songs_gone_at))"""
    return requests.selectExpr(
        "seq",
        *_ROW_KEY,
        "name_key",
        f"{deleted_at_sql} AS gone_at",
        f"""CASE WHEN problem = 'invalid' THEN problem
                 WHEN {deleted_at_sql} < seq THEN 'not_found'
                 WHEN problem IS NULL AND songs_gone_at < seq THEN 'wrong_parent'
                 ELSE problem
            END AS problem""",
    )


def settle_in_order(
    catalog: Catalog,
    addressed: DataFrame,
    names: DataFrame,
    max_slice_claims: int = MAX_SLICE_CLAIMS,
) -> DataFrame:
    """Return each request's outcome when requests are applied sequentially.

    Bind ``catalog`` and pass the resulting function to ``decide_requests``.
    """
    deleted_rows = _find_deleted_rows(catalog, addressed)
    requests = freeze(_flag_deleted_targets(addressed, deleted_rows))
    claim_columns = ("name_key", f"coalesce(gone_at, {MAX_SEQ}L) AS gone_at")
    claims = requests.filter("problem IS NULL AND name_key IS NOT NULL").selectExpr(
        "seq",
        "coalesce(table_name || target_id, string(seq)) AS holder",
        *claim_columns,
    )
    existing_names = semi_join(names, claims, "name_key").join(
        deleted_rows, _ROW_KEY, "left"
    )
    initial_holders = freeze(
        existing_names.selectExpr("table_name || target_id AS holder", *claim_columns)
    )
    with scratch_scope() as retain:
        rejected = retain(
            find_rejected_claims(claims, initial_holders, max_slice_claims)
        )
    outcomes = requests.join(
        rejected.selectExpr("seq", "'duplicate' AS refusal"), "seq", "left"
    )
    return outcomes.selectExpr("seq", "coalesce(problem, refusal, 'ok') AS outcome")
