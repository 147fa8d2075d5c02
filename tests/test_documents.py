"""Test each load step against a reference model that processes files sequentially."""

from collections import Counter

import pytest

from reelframe import Catalog
from reelframe.jobs.loading import REJECTED_FILES
from reelframe.queries import documents
from reelframe.sources.snapshots import Snapshot
from tests.support.awkward_data import to_yaml_bytes, build_movie_document
from tests.support.loader_model import CatalogModel, read_documents, valid_documents
from tests.support.tables import assert_same_rows, collect_rows, write_tables


def find_stored_id(model: CatalogModel, table: str, **values) -> int | None:
    row = None if None in values.values() else model.find(table, **values)
    return row and next(iter(row.values()))


def test_documents_are_parsed_in_file_order(spark, data):
    expected = [
        (doc.path, *doc.movie.values(), doc.cast, doc.kind, doc.songs, doc.blocks)
        for doc in valid_documents(data)
    ]
    assert_same_rows(documents.read_movie_docs(spark, data.folder), expected)


def test_invalid_files_are_quarantined_with_reason_and_message(spark, data, location):
    expected = [(doc.path, doc.reason) for doc in read_documents(data) if doc.reason]
    assert {reason for _, reason in expected} == {
        "unreadable",
        "shape",
        "date",
        "length",
    }
    assert_same_rows(documents.quarantine_files(spark, data.folder, location), expected)
    assert all(
        row["message"]
        for row in collect_rows(Snapshot.open(spark, location).read(REJECTED_FILES))
    )


def test_new_movie_is_created_from_first_file_with_its_title(spark, data):
    expected = [(*list(movie.values())[:-1], None) for movie in data.rows("movies")]
    for doc in valid_documents(data):
        if all(row[1] != doc.title for row in expected):
            expected.append((None, *doc.movie.values(), doc.path))
    assert_same_rows(documents.load_movies(spark, data.folder), expected)


def test_new_actors_are_inserted_once(spark, awkward):
    model = CatalogModel(awkward).load(valid_documents(awkward))
    expected = [
        (row["cast_name"], row["cast_id"] >= model.FIRST_NEW_ID)
        for row in model.cast_members
    ]
    assert_same_rows(
        documents.load_cast_members(spark, awkward.folder).drop("cast_id"), expected
    )


def test_cast_accumulates_across_files(spark, data, location):
    model, expected = CatalogModel(data), set()
    for doc in valid_documents(data):
        for name in doc.cast:
            movie_id = find_stored_id(model, "movies", movie_name=doc.title)
            cast_id = find_stored_id(model, "cast_members", cast_name=name)
            existing_link = model.find("movie_cast", movie_id=movie_id, cast_id=cast_id)
            expected.add((doc.title, name, movie_id, cast_id, not existing_link))
    assert_same_rows(documents.load_movie_cast(spark, data.folder, location), expected)

    saved_catalog = Catalog.open(spark, location)
    model.load(valid_documents(data))
    assert saved_catalog.movie_cast.count() == len(model.movie_cast)
    assert saved_catalog.cast_members.count() == len(model.cast_members)


def test_song_upsert_keeps_latest_position(spark, data):
    model = CatalogModel(data)
    positions = {
        (doc.title, name): position
        for doc in valid_documents(data)
        for position, name in enumerate(doc.songs, start=1)
    }
    titles = {movie["movie_id"]: movie["movie_name"] for movie in model.movies}
    expected, inserted = [], dict(positions)
    for song in model.songs:
        key, position = (titles.get(song["movie_id"]), song["song_name"]), song[
            "song_order"
        ]
        if key in positions and song["movie_id"] == find_stored_id(
            model, "movies", movie_name=key[0]
        ):
            position = positions[key]
            inserted.pop(key, None)
        change_type = "kept" if position == song["song_order"] else "updated"
        expected.append((song["song_id"], *key, position, change_type))
    expected += [
        (None, *key, position, "inserted") for key, position in inserted.items()
    ]
    assert_same_rows(documents.upsert_songs(spark, data.folder), expected)


def test_first_block_entry_is_the_movie_commentary(spark, data):
    model = CatalogModel(data)
    expected = [
        (
            doc.path,
            language,
            doc.title,
            find_stored_id(model, "movies", movie_name=doc.title),
            doc.kind,
            text,
        )
        for doc in valid_documents(data)
        for language, song, _, text in doc.texts()
        if song is None
    ]
    assert_same_rows(documents.load_movie_commentaries(spark, data.folder), expected)


@pytest.mark.parametrize("nested_songs", [True, False])
def test_song_commentaries_respect_nested_songs_option(spark, data, nested_songs):
    model, expected = CatalogModel(data), []
    for doc in valid_documents(data):
        movie_id = find_stored_id(model, "movies", movie_name=doc.title)
        for language, song, nested, text in doc.texts(nested_songs):
            if song is not None:
                song_id = find_stored_id(
                    model, "songs", movie_id=movie_id, song_name=song
                )
                expected.append(
                    (
                        doc.path,
                        language,
                        song,
                        doc.title,
                        song_id,
                        doc.kind,
                        nested,
                        text,
                    )
                )
    assert_same_rows(
        documents.load_song_commentaries(spark, data.folder, nested_songs), expected
    )


def test_reload_appends_only_commentaries_with_new_keys(spark, data):
    model, expected = CatalogModel(data), {}
    existing_keys = {tuple(row.values())[1:5] for row in model.commentaries}
    for doc in valid_documents(data):
        movie_id = find_stored_id(model, "movies", movie_name=doc.title)
        for language, song, _, text in doc.texts():
            song_id = find_stored_id(model, "songs", movie_id=movie_id, song_name=song)
            is_stored = movie_id is not None and (song is None or song_id is not None)
            if not (
                is_stored and (movie_id, song_id, doc.kind, language) in existing_keys
            ):
                expected.setdefault(
                    (doc.title, song, doc.kind, language), (text, doc.path)
                )
    rows = [key + values for key, values in expected.items()]
    assert_same_rows(documents.load_new_commentaries(spark, data.folder), rows)


def test_report_covers_every_file_and_saves_the_totals(spark, data, location):
    title_counts = Counter(movie["movie_name"] for movie in data.rows("movies"))
    expected = []
    for doc in read_documents(data):
        if doc.reason:
            expected.append((doc.path, False, False, None, None, None, None))
            continue
        title_counts[doc.title] += 1
        item_counts = (len(doc.cast), len(set(doc.songs)))
        expected.append(
            (
                doc.path,
                True,
                title_counts[doc.title] == 1,
                doc.title,
                doc.kind,
                *item_counts,
            )
        )
    assert_same_rows(documents.load_report(spark, data.folder, location), expected)
    assert Snapshot.open(spark, location).properties["load_totals"] == {
        "files_found": len(expected),
        "files_loaded": sum(row[1] for row in expected),
        "new_movies": sum(row[2] for row in expected),
    }


def test_metadata_conflicts_report_values_that_differ_from_first_write(spark, data):
    model = CatalogModel(data)
    first_by_title = {}
    expected = []
    for doc in valid_documents(data):
        stored = model.find("movies", movie_name=doc.title)
        retained = stored or first_by_title.setdefault(doc.title, doc.movie)
        for field, value in doc.movie.items():
            if value != retained[field]:
                formatted = (
                    None if v is None else str(v) for v in (value, retained[field])
                )
                expected.append(
                    (
                        doc.path,
                        field,
                        doc.title,
                        *formatted,
                        "catalog" if stored else "file",
                    )
                )
    assert_same_rows(documents.metadata_conflicts(spark, data.folder), expected)


def test_dropped_texts_are_reported_with_a_reason(spark, data):
    expected = []
    for doc in valid_documents(data):
        for language, entries in doc.blocks:
            flat_keys = {key for key, _, nested in entries if not nested}
            for key, text, nested in entries[1:]:
                entry = (doc.path, language, key, nested)
                similar_songs = (
                    song
                    for song in doc.songs
                    if song.lower().strip(" ") == key.lower().strip(" ")
                )
                if key not in doc.songs:
                    expected.append(
                        (*entry, "unlisted", next(similar_songs, None), text)
                    )
                elif nested and key in flat_keys:
                    expected.append((*entry, "shadowed", None, text))
    assert_same_rows(documents.unloaded_texts(spark, data.folder), expected)


def test_dropped_texts_report_scales_to_document_with_many_songs(spark, tmp_path):
    songs = [f"song {n}" for n in range(40_000)]
    block = {"first": "about the film", "songs": {song.upper(): song for song in songs}}
    yaml_bytes = to_yaml_bytes(
        build_movie_document(songs_order=songs, commentaries={"Hindi": block})
    )
    data = write_tables(
        tmp_path, {"movie_files": [{"file_path": "a.yaml", "file_bytes": yaml_bytes}]}
    )
    dropped_df = documents.unloaded_texts(spark, data.folder)
    assert dropped_df.filter("likely_song = commentary_text").count() == len(songs)
