"""Helpers for comparing catalogs whose new rows have different generated ids."""

from reelframe import Catalog
from tests.support.loader_model import CATALOG_TABLES, CatalogModel
from tests.support.tables import DataSet, assert_same_rows, collect_rows

_ID_COLUMNS = ("movie_id", "cast_id", "song_id", "commentary_id")


def _replace_new_ids_with_names(
    tables: dict[str, list[dict]], initial_data: DataSet | None
) -> dict[str, list[tuple]]:
    """Return the tables with each id not in ``initial_data`` replaced by its row's name."""
    existing_ids = {
        (key, row[key])
        for table in (CATALOG_TABLES if initial_data else ())
        for row in initial_data.rows(table)
        for key in _ID_COLUMNS
        if key in row
    }
    names_by_id = {
        ("movie_id", row["movie_id"]): row["movie_name"] for row in tables["movies"]
    }
    names_by_id |= {
        ("cast_id", row["cast_id"]): row["cast_name"] for row in tables["cast_members"]
    }
    names_by_id |= {
        ("song_id", row["song_id"]): row["song_name"] for row in tables["songs"]
    }

    def normalize_row(row: dict) -> tuple:
        is_new = next(iter(row.items())) not in existing_ids
        return tuple(
            (
                names_by_id.get((key, value))
                if key in _ID_COLUMNS and (key, value) not in existing_ids
                else value
            )
            for key, value in sorted(row.items())
            if not (is_new and key == "created_at")
        )

    return {
        table: [normalize_row(row) for row in rows] for table, rows in tables.items()
    }


def assert_same_catalog(
    catalog: Catalog, model: CatalogModel, initial_data: DataSet | None = None
) -> None:
    """Assert that all five tables match the model, ids are unique and new rows have ``created_at``."""
    tables = {table: collect_rows(catalog.table(table)) for table in CATALOG_TABLES}
    actual = _replace_new_ids_with_names(tables, initial_data)
    expected = _replace_new_ids_with_names(
        {table: getattr(model, table) for table in CATALOG_TABLES}, initial_data
    )
    for table in CATALOG_TABLES:
        assert_same_rows(actual[table], expected[table])
    for table, key in zip(
        ("movies", "cast_members", "songs", "commentaries"), _ID_COLUMNS, strict=True
    ):
        assert len({row[key] for row in tables[table]}) == len(tables[table])
        existing_ids = (
            {row[key] for row in initial_data.rows(table)} if initial_data else set()
        )
        assert all(
            row.get("created_at", True)
            for row in tables[table]
            if row[key] not in existing_ids
        )
