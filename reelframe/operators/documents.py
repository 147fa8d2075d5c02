"""Extract movies, actors, songs and texts from decoded movie documents, by natural key.

Conflicts between documents are resolved by the sortable column ``load_order``. Operators that query
the catalog also need each document's ``movie_id``, which may be null if the movie is not yet stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.functions.paths import (
    DEPTHS,
    is_yaml_at_depth,
    is_yaml_in_base_folder,
    path_sort_key,
)
from reelframe.plans.joins import anti_join, skew_join, prefilter_by_keys
from reelframe.plans.merging import first_per_key
from reelframe.plans.numbering import number_rows, number_rows_per_group
from reelframe.plans.staging import freeze, freeze_measured
from reelframe.schemas import LABEL_FIELDS, MOVIE_FIELDS

_FILE_SIZE_COLUMNS = ("file_path", "bigint(length(file_bytes)) AS size_bytes")


def list_base_folder(files: DataFrame) -> DataFrame:
    """List the files selected by a non-recursive folder load, with size and ``load_order``."""
    file_sizes = files.filter(is_yaml_in_base_folder()).selectExpr(*_FILE_SIZE_COLUMNS)
    return number_rows(freeze(file_sizes), ["file_path"], "load_order")


def list_by_depth(files: DataFrame) -> DataFrame:
    """List the files selected at each load ``depth``, with size and ``load_order``."""
    depths = F.array_compact(
        F.array(*(F.when(is_yaml_at_depth(depth), depth) for depth in DEPTHS))
    )
    selected, metrics = freeze_measured(
        files.selectExpr(*_FILE_SIZE_COLUMNS).withColumn("depth", F.explode(depths))
    )
    numbered = number_rows_per_group(
        selected, "depth", [path_sort_key()], "load_order", row_count=metrics["rows"]
    )
    return numbered.select("depth", "file_path", "load_order", "size_bytes")


def with_load_order(documents: DataFrame) -> DataFrame:
    """Add the ``load_order`` for a folder load, which sorts by path."""
    return documents.withColumn("load_order", path_sort_key())


def get_movie_ids_by_title(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return the ``movie_id`` for each title, using the lowest if several movies share it."""
    movies = prefilter_by_keys(catalog.movies, documents, "movie_name")
    return movies.groupBy("movie_name").agg(F.expr("min(movie_id) AS movie_id"))


def with_existing_movie_id(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Add the ``movie_id`` for each row's title, or null if it is not in the catalog."""
    return skew_join(df, get_movie_ids_by_title(catalog, df), "movie_name", "left")


def with_existing_cast_id(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Add the ``cast_id`` for each row's ``cast_name``, or null if it is not in the catalog."""
    actors_by_name = prefilter_by_keys(catalog.cast_members, df, "cast_name").groupBy(
        "cast_name"
    )
    return skew_join(
        df, actors_by_name.agg(F.expr("min(cast_id) AS cast_id")), "cast_name", "left"
    )


def with_existing_song(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``stored_order`` for each row, or nulls if its movie has no such song."""
    join_keys = ["movie_id", "song_name"]
    grouped_songs = prefilter_by_keys(catalog.songs, df, "movie_id").groupBy(*join_keys)
    existing_songs = grouped_songs.agg(
        F.expr("min(song_id) AS song_id"),
        F.expr("min_by(song_order, song_id) AS stored_order"),
    )
    return skew_join(df, existing_songs, join_keys, "left")


def get_first_document_per_title(documents: DataFrame) -> DataFrame:
    """Return the movie fields, nulls included, and ``file_path`` of each title's first document."""
    metadata = documents.select(*MOVIE_FIELDS, "file_path", "load_order")
    return first_per_key(metadata, "movie_name", "load_order").drop("load_order")


def new_movies(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return the movies to insert: one per title that is not in the catalog."""
    return get_first_document_per_title(documents).join(
        get_movie_ids_by_title(catalog, documents), "movie_name", "anti"
    )


def extract_credits(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return distinct title-actor pairs with a ``first_listed`` position and ``new_link`` flag."""
    movie_columns = ("movie_name", "movie_id")
    exploded_cast = documents.selectExpr(
        *movie_columns, "load_order", "posexplode(cast_names) AS (place, cast_name)"
    )
    credits = exploded_cast.groupBy(*movie_columns, "cast_name").agg(
        F.expr("min(struct(load_order, place)) AS first_listed")
    )
    existing_links = prefilter_by_keys(
        catalog.movie_cast, documents, "movie_id"
    ).distinct()
    flagged_links = existing_links.withColumn("new_link", F.lit(False))
    resolved = skew_join(
        with_existing_cast_id(catalog, credits),
        flagged_links,
        ["movie_id", "cast_id"],
        "left",
    )
    return resolved.fillna({"new_link": True})


def extract_songs(documents: DataFrame) -> DataFrame:
    """Return distinct title-song pairs with a ``first_listed`` position and last ``song_order``."""
    movie_columns = [
        column for column in ("movie_name", "movie_id") if column in documents.columns
    ]
    exploded_songs = documents.selectExpr(
        *movie_columns, "load_order", "posexplode(songs_order) AS (place, song_name)"
    )
    return exploded_songs.groupBy(*movie_columns, "song_name").agg(
        F.expr("min(struct(load_order, place)) AS first_listed"),
        F.expr("max(struct(load_order, place)).place + 1 AS song_order"),
    )


def upsert_songs(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return every song after the upsert, with its ``change``: 'inserted', 'updated' or 'kept'."""
    incoming = with_existing_movie_id(catalog, extract_songs(documents)).selectExpr(
        "movie_id",
        "song_name",
        "movie_name AS listed_title",
        "song_order AS listed_order",
    )
    songs_with_titles = skew_join(
        catalog.songs,
        catalog.movies.select("movie_id", "movie_name"),
        "movie_id",
        "left",
    )
    # A full join cannot split a skewed key, so rows without a movie get synthetic join keys.
    existing = songs_with_titles.selectExpr(
        "*", "coalesce(string(movie_id), 'song ' || song_id) AS owner"
    )
    incoming = incoming.selectExpr(
        "*", "coalesce(string(movie_id), 'title ' || listed_title) AS owner"
    )
    joined = existing.join(incoming, ["owner", "song_name"], "full")
    return joined.selectExpr(
        "song_id AS stored_song_id",
        "coalesce(listed_title, movie_name) AS movie_name",
        "song_name",
        "coalesce(listed_order, song_order) AS song_order",
        """CASE WHEN song_id IS NULL THEN 'inserted'
                WHEN listed_order IS NULL OR listed_order <=> song_order THEN 'kept'
                ELSE 'updated'
           END AS change""",
    )


def _entry_map_sql(condition: str) -> str:
    """Build SQL for a key-to-entry map of the block's entries that satisfy ``condition``."""
    return f"map_from_entries(transform(filter(block.entries, e -> {condition}), e -> (e.key, e)))"


def with_commentary_texts(documents: DataFrame, nested_songs: bool = True) -> DataFrame:
    """Replace the language blocks with ``texts``, an ordered array of the commentaries to load.

    Each block yields its first value as the movie-level text, with a null ``song_name``, and one
    text per listed song that it contains, with ``song_index`` as the position among the distinct
    songs. A flat song text takes precedence over a nested one, and ``nested_songs=False`` ignores
    nested ones.
    """
    # Zipping two maps is a hash join inside the row, so a huge document still takes linear time.
    entry_map = _entry_map_sql("NOT e.nested")
    if nested_songs:
        entry_map = f"map_zip_with({entry_map}, {_entry_map_sql('e.nested')}, (key, a, b) -> coalesce(a, b))"
    song_index_map = "map_from_entries(transform(array_distinct(songs_order), (song, i) -> (song, i)))"
    texts_sql = f"""flatten(transform(commentaries, block -> array_prepend(
        array_compact(map_values(map_zip_with({song_index_map}, {entry_map}, (song, i, entry) -> if(
            i IS NULL OR entry IS NULL,
            NULL,
            struct(block.language AS language, song AS song_name, i AS song_index,
                   entry.nested AS nested, entry.text AS commentary_text))))),
        struct(block.language AS language, string(NULL) AS song_name, int(NULL) AS song_index,
               false AS nested, block.entries[0].text AS commentary_text))))"""
    return documents.withColumn("texts", F.expr(texts_sql)).drop("commentaries")


def explode_texts(documents: DataFrame, nested_songs: bool = True) -> DataFrame:
    """Return one row per commentary to load, along with its document's other columns."""
    return with_commentary_texts(documents, nested_songs).selectExpr(
        "* EXCEPT (texts)", "inline(texts)"
    )


def find_new_commentaries(catalog: Catalog, texts: DataFrame) -> DataFrame:
    """Return the first text per movie, song, type and language that has no existing commentary.

    ``texts`` must include ``movie_id`` and ``song_id``, which are null if not in the catalog.
    """
    deduplicated = first_per_key(
        texts, ["movie_name", "song_name", *LABEL_FIELDS], "load_order"
    )
    candidates = deduplicated.withColumn(
        "subject", F.expr("if(song_name IS NULL, '', string(song_id))")
    )
    existing = prefilter_by_keys(catalog.commentaries, texts, "movie_id").withColumn(
        "subject", F.expr("coalesce(string(song_id), '')")
    )
    return anti_join(candidates, existing, ["movie_id", "subject", *LABEL_FIELDS]).drop(
        "subject"
    )


def find_dropped_texts(documents: DataFrame) -> DataFrame:
    """Return texts that a load drops: 'unlisted' in ``songs_order``, or 'shadowed' by a flat text.

    ``likely_song`` is the listed song that matches an unlisted key, ignoring case and leading or
    trailing spaces.
    """
    entry_pair_map = f"""map_zip_with({_entry_map_sql("NOT e.nested")}, {_entry_map_sql("e.nested")},
                               (key, flat, nested) -> array(flat, nested))"""
    song_reason_map = "map_from_entries(transform(array_distinct(songs_order), song -> (song, 'shadowed')))"
    is_dropped = """if(entry.nested, reason IS NULL OR pair[0] IS NOT NULL,
                       reason IS NULL AND entry.key <> block.entries[0].key)"""
    dropped_sql = f"""flatten(transform(commentaries, block -> flatten(map_values(
        map_zip_with({entry_pair_map}, {song_reason_map}, (key, pair, reason) -> transform(
            filter(coalesce(pair, array()), entry -> {is_dropped}),
            entry -> struct(key AS entry_key, int(NULL) AS place, struct(
                block.language AS language, entry.nested AS nested, entry.text AS text,
                coalesce(reason, 'unlisted') AS reason) AS lost)))))))"""
    songs_sql = "transform(songs_order, (s, i) -> struct(s AS entry_key, i AS place, NULL AS lost))"
    # Emit song rows only for files with dropped texts; the window below matches them by key.
    entries = documents.withColumn("dropped", F.expr(dropped_sql)).selectExpr(
        "file_path",
        f"inline(if(size(dropped) = 0, dropped, concat(dropped, {songs_sql})))",
    )
    matching_song_sql = (
        "min_by(entry_key, place) OVER (PARTITION BY file_path, lower(trim(entry_key)))"
    )
    matched = entries.withColumn("lookalike", F.expr(matching_song_sql)).filter(
        "place IS NULL"
    )
    return matched.selectExpr(
        "file_path",
        "lost.language",
        "entry_key",
        "lost.nested",
        "lost.reason",
        "if(lost.reason = 'unlisted', lookalike, NULL) AS likely_song",
        "lost.text AS commentary_text",
    )


def build_file_report(catalog: Catalog, decoded: DataFrame) -> DataFrame:
    """Summarize each decoded file: whether it loads, whether it creates a movie, and its contents."""
    detail_exprs = {
        "movie_name": "movie_name",
        "commentary_type": "commentary_type",
        "listed_cast": "size(cast_names)",
        "distinct_songs": "size(array_distinct(songs_order))",
    }
    files = freeze(
        decoded.selectExpr(
            "file_path",
            "load_order",
            "reason IS NULL AS loaded",
            *(
                f"if(reason IS NULL, {expr}, NULL) AS {name}"
                for name, expr in detail_exprs.items()
            ),
        )
    )
    new_titles = (
        files.filter("loaded")
        .groupBy("movie_name")
        .agg(F.expr("min(load_order) AS created_by"))
        .join(get_movie_ids_by_title(catalog, files), "movie_name", "anti")
    )
    return skew_join(files, new_titles, "movie_name", "left").selectExpr(
        "file_path",
        "loaded",
        "load_order <=> created_by AS created_movie",
        *detail_exprs,
    )


def find_metadata_conflicts(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return dates and crew names in documents that differ from the values a load retains."""
    fields = MOVIE_FIELDS[1:]
    fields_struct = f"struct({', '.join(fields)})"
    metadata = freeze(documents.select(*MOVIE_FIELDS, "file_path", "load_order"))
    existing = first_per_key(
        prefilter_by_keys(catalog.movies, metadata, "movie_name"),
        "movie_name",
        "movie_id",
    )
    retained = (
        get_first_document_per_title(metadata)
        .selectExpr("movie_name", f"{fields_struct} AS from_file")
        .join(
            existing.selectExpr("movie_name", f"{fields_struct} AS from_catalog"),
            "movie_name",
            "left",
        )
        .selectExpr(
            "movie_name",
            "coalesce(from_catalog, from_file) AS kept",
            "if(from_catalog IS NULL, 'file', 'catalog') AS kept_from",
        )
    )
    stack_args = ", ".join(
        f"'{field}', string({field}), string(kept.{field})" for field in fields
    )
    unpivoted = skew_join(metadata, retained, "movie_name").selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (field, file_value, kept_value)"
    )
    return unpivoted.filter("NOT file_value <=> kept_value").select(
        "file_path", "field", "movie_name", "file_value", "kept_value", "kept_from"
    )
