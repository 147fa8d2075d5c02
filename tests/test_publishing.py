"""Test that copies, exports and database upserts match the catalog."""

from datetime import date

import pytest
from reelframe.schemas import CATALOG_TABLES
from reelframe.sources.database import Database


def filter_by_constraints(data) -> dict[str, list[dict]]:
    """Return the rows that satisfy the database constraints when inserted sequentially."""
    valid_rows = {}
    inserted_ids = set()
    seen_unique_keys = set()
    for table, schema in CATALOG_TABLES.items():
        valid_rows[table] = []
        id_columns = [] if table == "movie_cast" else schema.names[:1]
        for row in sorted(data.rows(table), key=lambda row: next(iter(row.values()))):
            foreign_keys = {
                (k, v)
                for k, v in row.items()
                if k.endswith("_id") and k not in id_columns and v is not None
            }
            unique_key = {
                "cast_members": (row.get("cast_name"),),
                "songs": (row.get("movie_id"), row.get("song_name")),
            }.get(table, (None,))
            if (
                foreign_keys <= inserted_ids
                and unique_key not in seen_unique_keys
                and len(row.get("movie_name", "")) <= 255
            ):
                valid_rows[table].append(row)
                inserted_ids.update((key, row[key]) for key in id_columns)
                seen_unique_keys.update([] if None in unique_key else [unique_key])
    return valid_rows


def test_postgresql_ddl_includes_identity_column_and_constraints(spark):
    statement = Database(spark, "jdbc:postgresql:films").create_statement("songs")
    assert '"song_id" BIGINT NOT NULL GENERATED BY DEFAULT AS IDENTITY' in statement
    assert '"song_name" VARCHAR(255) NOT NULL' in statement
    assert 'UNIQUE ("movie_id", "song_name")' in statement
    assert 'FOREIGN KEY ("movie_id") REFERENCES movies ON DELETE CASCADE' in statement
