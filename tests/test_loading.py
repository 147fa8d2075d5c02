"""Test that end-to-end loads produce the same catalog as loading the files sequentially."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelframe import Catalog
from reelframe.catalog import init_catalog_from_export
from reelframe.jobs import loading
from reelframe.operators.loading import LoadOptions
from reelframe.queries import browsing
from reelframe.queries import loading as queries
from reelframe.schemas import CATALOG_TABLES
from reelframe.sources.filesystem import SharedPath
from reelframe.sources.snapshots import Snapshot
from tests.support.awkward_data import to_yaml_bytes, build_movie_document
from tests.support.catalogs import assert_same_catalog
from tests.support.loader_model import CatalogModel, read_documents, valid_documents
from tests.support.tables import assert_same_rows, create_table_df, collect_rows

NOON = datetime(2025, 2, 1, 12)


def write_files_to_folder(files: list[dict], folder: Path) -> str:
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return str(folder)


def test_flat_folder_loads_into_a_new_catalog(spark, data, location):
    result = queries.load_catalog_dir(spark, data.folder, location)
    model = CatalogModel().load(valid_documents(data, folders=(0,)))
    assert_same_rows(result, model.summary(*result.columns))
    assert_same_catalog(Catalog.open(spark, location), model)


def test_directory_tree_merges_into_existing_catalog(spark, data, location):
    result = queries.load_catalog_tree(spark, data.folder, out=location)
    model = CatalogModel(data).load(valid_documents(data, folders=(2, 3)))
    assert_same_rows(result, model.summary(*result.columns))
    assert_same_catalog(Catalog.open(spark, location), model, data)


@pytest.mark.usefixtures("without_broadcasts")
def test_load_options_ignore_nested_songs_and_skip_duplicates(spark, awkward, location):
    files = create_table_df(spark, "movie_files", awkward.rows("movie_files"))
    options = LoadOptions(nested_songs=False, skip_repeats=True)
    result = loading.load_files(
        init_catalog_from_export(spark, awkward.folder, location), files, options
    )
    model = CatalogModel(awkward).load(
        valid_documents(awkward), nested_songs=False, skip_repeats=True
    )
    assert_same_catalog(result.catalog, model, awkward)
    assert_same_catalog(
        loading.load_files(result.snapshot, files, options).catalog, model, awkward
    )


def test_commentary_ids_increase_in_load_order(spark, location):
    paths = ["a/z.yaml", "a b/c.yaml", "b.yaml"]
    documents = [
        build_movie_document(commentaries={"Hindi": {"first": path}}) for path in paths
    ]
    rows = [
        {"file_path": path, "file_bytes": to_yaml_bytes(doc)}
        for path, doc in zip(paths, documents, strict=True)
    ]
    result = loading.load_tree(
        spark, create_table_df(spark, "movie_files", rows[::-1]), location, depth=0
    )
    texts = result.catalog.commentaries.orderBy("commentary_id")
    assert [row["commentary_text"] for row in collect_rows(texts)] == paths


def test_document_with_many_songs_loads_completely(spark, location):
    songs = [f"song {n}" for n in range(60_000)]
    block = {
        "first": "about the film",
        "songs": {song: song for song in reversed(songs)},
    }
    document = build_movie_document(songs_order=songs, commentaries={"Hindi": block})
    files = create_table_df(
        spark,
        "movie_files",
        [{"file_path": "a.yaml", "file_bytes": to_yaml_bytes(document)}],
    )
    catalog = loading.load_folder(spark, files, location).catalog
    joined_df = catalog.commentaries.join(catalog.songs, "song_id")
    assert joined_df.filter("commentary_text = song_name").count() == len(songs)


@pytest.mark.parametrize("depth", [-1, 3, "2"])
def test_invalid_depth_raises_value_error(spark, tmp_path, location, depth):
    with pytest.raises(ValueError, match="depth"):
        loading.load_tree(spark, str(tmp_path), location, depth)


def test_rebuild_keeps_actors_and_never_reuses_an_id(spark, awkward, location):
    result = queries.rebuild_catalog_by_depth(spark, awkward.folder, location)
    model, expected = CatalogModel(awkward), []
    for depth in (0, 1, 2):
        model.movies, model.movie_cast, model.songs, model.commentaries = [], [], [], []
        all_docs, valid_docs = (
            reader(awkward, (depth, depth + 1))
            for reader in (read_documents, valid_documents)
        )
        model.load(valid_docs)
        tables = (
            model.movies,
            model.movie_cast,
            model.songs,
            model.cast_members,
            model.commentaries,
        )
        expected.append((depth, *map(len, (all_docs, valid_docs, *tables))))
    assert_same_rows(result, expected)
    assert_same_catalog(Catalog.open(spark, location), model, awkward)

    snapshots = [Snapshot.open(spark, location, version) for version in (1, 2, 3, 4)]
    ids = [
        row["song_id"]
        for snapshot in snapshots
        for row in collect_rows(snapshot.read("songs"))
    ]
    assert len(ids) == len(set(ids))


def test_truncate_keeps_actors_schemas_and_id_high_water_marks(
    spark, awkward, catalog, location
):
    counts_before = [len(awkward.rows(table)) for table in CATALOG_TABLES]
    assert_same_rows(
        queries.truncate_catalog(spark, awkward.folder, location),
        [("before", *counts_before), ("after", 0, counts_before[1], 0, 0, 0)],
    )
    truncated = Catalog.open(spark, location)
    assert truncated.id_marks == catalog.id_marks
    assert truncated.songs.schema == CATALOG_TABLES["songs"]


def test_interrupted_load_resumes_with_the_same_rows_and_ids(
    spark, awkward, tmp_path, location, monkeypatch
):
    files = create_table_df(spark, "movie_files", awkward.rows("movie_files"))
    options = LoadOptions(loaded_at=NOON)
    uninterrupted = loading.load_tree(
        spark, files, str(tmp_path / "unbroken"), 2, options
    ).snapshot

    def fail_write(*_):
        raise OSError("stopped")

    first_attempt = loading.load_in_commits(spark, files, location, 2, 2, options)
    committed = next(first_attempt).snapshot
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "create_text", fail_write)
        next(first_attempt)
    assert Snapshot.open(spark, location).tables == committed.tables

    assert len(loading.resume_load(spark, files, location, 2, 1, options)) == 1
    assert loading.resume_load(spark, files, location, 2, 1, options) == []
    resumed = Snapshot.open(spark, location)
    assert resumed.version == 2
    for table in uninterrupted.tables:
        assert_same_rows(resumed.read(table), uninterrupted.read(table))


def test_files_with_same_name_in_different_folders_both_load(spark, tmp_path, location):
    for title in ("One", "Two"):
        file = {
            "file_path": "short.yaml",
            "file_bytes": to_yaml_bytes(build_movie_document(title)),
        }
        assert loading.resume_load(
            spark, write_files_to_folder([file], tmp_path / "in" / title), location, 0
        )
    assert loading.resume_load(spark, str(tmp_path / "in"), location, 1) == []
    assert_same_rows(
        Catalog.open(spark, location).movies.select("movie_name"), [("One",), ("Two",)]
    )


def test_multi_commit_load_reads_each_file_once(spark, location):
    read_count = spark.sparkContext.accumulator(0)
    document = to_yaml_bytes(build_movie_document())

    @F.udf("binary")
    def read_and_count(path):
        read_count.add(1)
        return document

    paths = create_table_df(
        spark, "movie_files", [{"file_path": f"{n}.yaml"} for n in range(6)]
    )
    files = paths.withColumn(
        "file_bytes", read_and_count.asNondeterministic()("file_path")
    )
    assert len(loading.resume_load(spark, files, location, 0, commits=3)) == 3
    assert read_count.value == 6


def test_loaded_catalog_supports_report_and_stats_queries(spark, awkward, location):
    report = queries.report_loaded_catalog(spark, awkward.folder, out=location)
    model = CatalogModel(awkward).load(valid_documents(awkward, (2, 3)))

    def nulls_last(values):
        return [(value is None, value) for value in values]

    row_counts = {
        t: len(getattr(model, t))
        for t in ("movies", "songs", "cast_members", "commentaries")
    }
    movies = [
        (row["release_date"], row["movie_name"], row["director"])
        for row in model.movies
    ]
    year_counts = Counter(
        release_date and release_date.year for release_date, *_ in movies
    )
    sections = {
        "counts": [
            (name, None, None, None, total) for name, total in row_counts.items()
        ],
        "years": [
            (None, year, None, None, n)
            for year, n in sorted(year_counts.items(), key=nulls_last)
        ],
        "earliest": [
            (title, None, release_date, director, None)
            for release_date, title, director in sorted(movies, key=nulls_last)[:5]
        ],
    }
    assert_same_rows(
        report,
        [
            (name, n, *row)
            for name, rows in sections.items()
            for n, row in enumerate(rows, 1)
        ],
    )
    assert_same_rows(browsing.catalog_stats(spark, location), [row_counts])
    assert Snapshot.open(spark, location).version == 2
