"""Tests that audits detect constraint violations and curation jobs commit the changes they report."""

from reelframe import Catalog
from reelframe.jobs.curation import MERGED_MOVIES, MERGED_SONGS
from reelframe.queries import audits, curation
from reelframe.sources.snapshots import Snapshot
from tests.support.catalogs import assert_same_catalog
from tests.support.loader_model import CatalogModel
from tests.support.tables import assert_same_rows, write_tables


def test_audit_counts_each_violation_type(spark, tmp_path):
    base_commentary = {
        "commentary_type": "long",
        "language": "Hindi",
        "commentary_text": "",
    }
    tables = {
        "movies": [
            {"movie_id": 1, "movie_name": "x" * 256},
            {"movie_id": 1},
            {"movie_id": 2, "movie_name": ""},
        ],
        "cast_members": [
            {"cast_id": 1, "cast_name": "A"},
            {"cast_id": 2, "cast_name": "A"},
        ],
        "movie_cast": [{"movie_id": 2, "cast_id": 3}] * 2,
        "songs": [{"song_id": 1, "song_name": "S"}, {"song_id": 2, "song_name": "S"}],
        "commentaries": [
            base_commentary | {"commentary_id": 1, "movie_id": 2, "song_id": 1}
        ],
    }
    assert_same_rows(
        audits.audit_catalog(spark, write_tables(tmp_path / "faulty", tables).folder),
        [
            ("movies", "movie_name", "missing", 1),
            ("movies", "movie_name", "too_long", 1),
            ("movies", "movie_id", "repeated", 1),
            ("cast_members", "cast_name", "repeated", 1),
            ("movie_cast", "movie_id, cast_id", "repeated", 1),
            ("movie_cast", "cast_id", "dangling", 2),
            ("commentaries", "song_id", "wrong_parent", 1),
        ],
    )


def test_dedupe_commentaries_is_idempotent(spark, awkward, location):
    first_run_df, second_run_df = (
        curation.dedupe_commentaries(spark, awkward.folder, location) for _ in range(2)
    )
    assert (
        first_run_df.count()
        == second_run_df.count()
        < len(awkward.rows("commentaries"))
    )
    assert second_run_df.filter("removed > 0").isEmpty()


def test_merging_duplicate_movies_remaps_child_rows(spark, awkward, location):
    curation.merge_duplicate_movies(spark, awkward.folder, location)

    model, canonical_ids = CatalogModel(awkward), {}
    movie_id_map = {
        row["movie_id"]: canonical_ids.setdefault(
            (row["movie_name"], row["release_date"]), row["movie_id"]
        )
        for row in model.movies
    }
    song_id_map = {
        row["song_id"]: canonical_ids.setdefault(
            (movie_id_map[row["movie_id"]], row["song_name"]), row["song_id"]
        )
        for row in model.songs
        if row["movie_id"] in movie_id_map
    }
    model.movies = [
        row for row in model.movies if movie_id_map[row["movie_id"]] == row["movie_id"]
    ]
    model.songs = [
        row
        for row in model.songs
        if song_id_map.get(row["song_id"]) in (None, row["song_id"])
    ]
    for row in [*model.movie_cast, *model.songs, *model.commentaries]:
        row["movie_id"] = movie_id_map.get(row["movie_id"], row["movie_id"])
    for row in model.commentaries:
        row["song_id"] = song_id_map.get(row["song_id"], row["song_id"])
    model.movie_cast = [
        dict(link) for link in {tuple(link.items()) for link in model.movie_cast}
    ]

    snapshot = Snapshot.open(spark, location)
    assert_same_catalog(Catalog.from_snapshot(snapshot), model, awkward)
    for table, id_map in ((MERGED_MOVIES, movie_id_map), (MERGED_SONGS, song_id_map)):
        assert_same_rows(
            snapshot.read(table),
            [(old_id, new_id) for old_id, new_id in id_map.items() if old_id != new_id],
        )
