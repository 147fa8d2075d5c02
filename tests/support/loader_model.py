"""Pure-Python reference model of the movie loader, processing one file and one row at a time."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import count

import yaml

from tests.support.tables import DataSet

CREW_FIELDS = ("director", "producer", "music_director", "lyricist")
CATALOG_TABLES = ("movies", "cast_members", "movie_cast", "songs", "commentaries")


@dataclass
class Document:
    path: str
    modified_at: datetime
    reason: str | None = None
    movie: dict | None = None
    cast: list[str] | None = None
    kind: str | None = None
    songs: list[str] | None = None
    blocks: list[tuple[str, list[tuple[str, str, bool]]]] | None = None

    @property
    def title(self) -> str:
        return self.movie["movie_name"]

    def texts(
        self, nested_songs: bool = True
    ) -> Iterator[tuple[str, str | None, bool, str]]:
        """Yield ``(language, song, is_nested, text)`` for each commentary that the loader stores."""
        for language, entries in self.blocks:
            yield language, None, False, entries[0][1]
            for song in dict.fromkeys(self.songs):
                matches = sorted(
                    (is_nested, text) for key, text, is_nested in entries if key == song
                )
                if matches and (nested_songs or not matches[0][0]):
                    yield language, song, *matches[0]


def _to_text(value) -> str:
    if value is None or isinstance(value, (list, dict)):
        raise TypeError(value)
    return str(value)


def _texts(values) -> list[str]:
    if not isinstance(values, list):
        raise TypeError(values)
    return [_to_text(value) for value in values]


def _parse_commentary_entries(block: dict) -> list[tuple[str, str, bool]]:
    _to_text([*block.values()][0])
    entries = []
    for key, value in block.items():
        if key == "songs" and isinstance(value, dict):
            entries += [
                (_to_text(song), _to_text(text), True) for song, text in value.items()
            ]
        else:
            entries.append((_to_text(key), _to_text(value), False))
    return entries


def _populate_document(document: Document, file_bytes: bytes) -> str | None:
    try:
        root = yaml.load(file_bytes.decode(), yaml.CSafeLoader)
    except (yaml.YAMLError, ValueError, KeyError):
        return "unreadable"
    try:
        metadata = root["metadata"]
        document.movie = {
            "movie_name": _to_text(metadata["movie_name"]),
            "release_date": metadata["release_date"],
            **{
                field: None if metadata[field] is None else _to_text(metadata[field])
                for field in CREW_FIELDS
            },
        }
        document.cast, document.songs = _texts(metadata["cast"]), _texts(
            root["songs_order"]
        )
        document.kind = _to_text(root["commentary_type"])
        document.blocks = [
            (_to_text(key), _parse_commentary_entries(block))
            for key, block in root["commentaries"].items()
        ]
    except (TypeError, LookupError, AttributeError):
        return "shape"
    try:
        raw_date = document.movie["release_date"]
        document.movie["release_date"] = datetime.strptime(raw_date, "%d %B %Y").date()
    except (TypeError, ValueError):
        return "date"
    names = [
        document.title,
        *(document.movie[field] or "" for field in CREW_FIELDS),
        *document.cast,
        *document.songs,
    ]
    labels = [document.kind, *(language for language, _ in document.blocks)]
    return (
        "length" if max(map(len, names)) > 255 or max(map(len, labels)) > 50 else None
    )


def read_documents(
    data: DataSet, folders: tuple[int, ...] | None = None
) -> list[Document]:
    """Parse the ``.yaml`` files in path order, optionally only at the directory depths in ``folders``."""
    documents = []
    for file in sorted(
        data.rows("movie_files"), key=lambda file: file["file_path"].split("/")
    ):
        path = file["file_path"]
        if path.endswith(".yaml") and (folders is None or path.count("/") in folders):
            document = Document(path, file["modified_at"])
            document.reason = _populate_document(document, file["file_bytes"])
            documents.append(document)
    return documents


def valid_documents(
    data: DataSet, folders: tuple[int, ...] | None = None
) -> list[Document]:
    return [
        document
        for document in read_documents(data, folders)
        if document.reason is None
    ]


class CatalogModel:
    """In-memory model of the five catalog tables as lists of dicts. New ids start at ``FIRST_NEW_ID``."""

    FIRST_NEW_ID = 1 << 50

    def __init__(self, data: DataSet | None = None):
        tables = (data.rows(name) if data else [] for name in CATALOG_TABLES)
        (
            self.movies,
            self.cast_members,
            self.movie_cast,
            self.songs,
            self.commentaries,
        ) = (sorted(rows, key=lambda row: next(iter(row.values()))) for rows in tables)
        self.files = Counter()
        self._ids = count(self.FIRST_NEW_ID)

    def find(self, table: str, **filters) -> dict | None:
        return next(
            (row for row in getattr(self, table) if filters.items() <= row.items()),
            None,
        )

    def add(self, table: str, id_column: str, **values) -> dict:
        getattr(self, table).append({id_column: next(self._ids), **values})
        return getattr(self, table)[-1]

    def link(self, movie_id: int, cast_names: list[str]) -> None:
        for name in cast_names:
            actor = self.find("cast_members", cast_name=name)
            actor = actor or self.add("cast_members", "cast_id", cast_name=name)
            link = {"movie_id": movie_id, "cast_id": actor["cast_id"]}
            if link not in self.movie_cast:
                self.movie_cast.append(link)

    def load(
        self, documents: list[Document], nested_songs=True, skip_repeats=False
    ) -> "CatalogModel":
        for document in documents:
            movie = self.find("movies", movie_name=document.title)
            movie_id = (movie or self.add("movies", "movie_id", **document.movie))[
                "movie_id"
            ]
            self.files[movie_id] += 1
            self.link(movie_id, document.cast)
            song_ids = {None: None}
            for position, name in enumerate(document.songs, start=1):
                song_key = {"movie_id": movie_id, "song_name": name}
                song = self.find("songs", **song_key) or self.add(
                    "songs", "song_id", **song_key
                )
                song["song_order"], song_ids[name] = position, song["song_id"]
            for language, song, _, text in document.texts(nested_songs):
                commentary_key = {
                    "movie_id": movie_id,
                    "song_id": song_ids[song],
                    "commentary_type": document.kind,
                    "language": language,
                }
                if not (skip_repeats and self.find("commentaries", **commentary_key)):
                    self.add(
                        "commentaries",
                        "commentary_id",
                        **commentary_key,
                        commentary_text=text,
                    )
        return self

    def children(self, table: str, movie: dict) -> list[dict]:
        return [
            row for row in getattr(self, table) if row["movie_id"] == movie["movie_id"]
        ]

    def summary(self, *columns: str) -> list[tuple]:
        """Return one row per movie, selecting ``columns`` from its fields, counts and name lists."""
        cast_names_by_id = {
            actor["cast_id"]: actor["cast_name"] for actor in self.cast_members
        }

        def summarize_movie(movie: dict) -> dict:
            links, songs, commentaries = (
                self.children(table, movie) for table in CATALOG_TABLES[2:]
            )
            sorted_songs = sorted(
                (song["song_order"] or 0, song["song_name"]) for song in songs
            )
            movie_commentary_count = sum(
                commentary["song_id"] is None for commentary in commentaries
            )
            return movie | {
                "stored_movie_id": (
                    movie["movie_id"] if movie["movie_id"] < self.FIRST_NEW_ID else None
                ),
                "files": self.files[movie["movie_id"]],
                "cast_links": len(links),
                "songs": len(songs),
                "commentaries": len(commentaries),
                "cast_names": sorted(
                    cast_names_by_id[link["cast_id"]]
                    for link in links
                    if link["cast_id"] in cast_names_by_id
                ),
                "song_names": [name for _, name in sorted_songs],
                "movie_texts": movie_commentary_count,
                "song_texts": len(commentaries) - movie_commentary_count,
            }

        return [
            tuple(row[column] for column in columns)
            for row in map(summarize_movie, self.movies)
        ]
