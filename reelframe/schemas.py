"""Schemas and integrity constraints for the catalog tables and input feeds."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CREW_FIELDS = ("director", "producer", "music_director", "lyricist")
MOVIE_FIELDS = ("movie_name", "release_date", *CREW_FIELDS)
SONG_FIELDS = ("song_name", "song_order")
LABEL_FIELDS = ("commentary_type", "language")
COMMENTARY_FIELDS = (*LABEL_FIELDS, "commentary_text")

# The five catalog tables in dependency order (parents before children).
CATALOG_TABLES = {
    "movies": struct_of(
        movie_id=BIGINT,
        movie_name=STRING,
        release_date=DateType(),
        **dict.fromkeys(CREW_FIELDS, STRING),
        created_at=TIMESTAMP,
    ),
    "cast_members": struct_of(cast_id=BIGINT, cast_name=STRING),
    "movie_cast": struct_of(movie_id=BIGINT, cast_id=BIGINT),
    "songs": struct_of(
        song_id=BIGINT, movie_id=BIGINT, song_name=STRING, song_order=INT
    ),
    "commentaries": struct_of(
        commentary_id=BIGINT,
        movie_id=BIGINT,
        song_id=BIGINT,
        **dict.fromkeys(COMMENTARY_FIELDS, STRING),
        created_at=TIMESTAMP,
    ),
}

FEED_TABLES = {
    "movie_files": struct_of(
        file_path=STRING, modified_at=TIMESTAMP, file_bytes=BinaryType()
    ),
    "record_files": struct_of(
        file_path=STRING,
        modified_at=TIMESTAMP,
        table_name=STRING,
        file_bytes=BinaryType(),
    ),
    "change_requests": struct_of(
        seq=BIGINT,
        requested_at=TIMESTAMP,
        request_type=STRING,
        movie_id=BIGINT,
        song_id=BIGINT,
        commentary_id=BIGINT,
        **dict.fromkeys(MOVIE_FIELDS, STRING),
        cast_names=STRING_ARRAY,
        song_name=STRING,
        song_order=INT,
        **dict.fromkeys(COMMENTARY_FIELDS, STRING),
    ),
    "lookup_requests": struct_of(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        route=STRING,
        movie_id=BIGINT,
        song_id=BIGINT,
        movie_name=STRING,
        song_name=STRING,
        **dict.fromkeys(LABEL_FIELDS, STRING),
    ),
    "saved_searches": struct_of(
        search_id=BIGINT,
        route=STRING,
        term=STRING,
        **dict.fromkeys(LABEL_FIELDS, STRING),
        page_skip=INT,
        page_limit=INT,
    ),
}

TABLES = CATALOG_TABLES | FEED_TABLES

# Surrogate key of each table that has one. The same column name in another table is a foreign key.
ID_COLUMNS = {
    "movies": "movie_id",
    "cast_members": "cast_id",
    "songs": "song_id",
    "commentaries": "commentary_id",
}

PRIMARY_KEYS = {table: (column,) for table, column in ID_COLUMNS.items()} | {
    "movie_cast": ("movie_id", "cast_id")
}

UNIQUE_KEYS = {"cast_members": ("cast_name",), "songs": ("movie_id", "song_name")}

REQUIRED_COLUMNS = {
    "movies": ("movie_id", "movie_name"),
    "cast_members": ("cast_id", "cast_name"),
    "movie_cast": ("movie_id", "cast_id"),
    "songs": ("song_id", "song_name"),
    "commentaries": ("commentary_id", *COMMENTARY_FIELDS),
}

# Maximum length, in code points, of each length-limited column.
MAX_LENGTHS = {
    **dict.fromkeys(("movie_name", *CREW_FIELDS, "cast_name", "song_name"), 255),
    **dict.fromkeys(LABEL_FIELDS, 50),
}


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("movie_cast", "movie_id", "movies"),
    ForeignKey("movie_cast", "cast_id", "cast_members"),
    ForeignKey("songs", "movie_id", "movies"),
    ForeignKey("commentaries", "movie_id", "movies"),
    ForeignKey("commentaries", "song_id", "songs"),
)
