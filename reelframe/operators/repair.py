"""Find stored rows that violate the catalog's constraints, and report the reason for each.

Parent tables are validated before their children, using only ids so that no text is shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.plans.joins import skew_join
from reelframe.plans.parallel import map_concurrently
from reelframe.plans.staging import stage
from reelframe.schemas import (
    FOREIGN_KEYS,
    ID_COLUMNS,
    MAX_LENGTHS,
    PRIMARY_KEYS,
    UNIQUE_KEYS,
)

# A table's foreign keys reference only tables in earlier levels.
_DEPENDENCY_LEVELS = (
    ("movies", "cast_members"),
    ("movie_cast", "songs"),
    ("commentaries",),
)


def _validate_rows(
    df: DataFrame, table: str, validated: Mapping[str, DataFrame]
) -> DataFrame:
    length_limited_columns = [column for column in df.columns if column in MAX_LENGTHS]
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.table == table]
    id_columns = [column for column in df.columns if column in ID_COLUMNS.values()]
    for _, column, parent in foreign_keys:
        df = skew_join(
            df,
            validated[parent].selectExpr(column, f"struct(*) AS {parent}"),
            column,
            "left",
        )
    violations = {
        "length": [
            f"length({column}) > {MAX_LENGTHS[column]}"
            for column in length_limited_columns
        ],
        "dangling": [
            f"{fk.column} IS NOT NULL AND {fk.parent} IS NULL" for fk in foreign_keys
        ],
        "cascade": [f"{fk.parent}.outcome <> 'kept'" for fk in foreign_keys],
        "wrong_parent": [
            "song_id IS NOT NULL AND movie_id IS NOT NULL AND NOT songs.movie_id <=> movie_id"
            for fk in foreign_keys
            if fk.parent == "songs"
        ],
    }
    cases = (
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in violations.items()
        if conditions
    )
    df = df.withColumn("outcome", F.expr(f"CASE {' '.join(cases)} ELSE 'kept' END"))
    if table in UNIQUE_KEYS:
        unique_key = UNIQUE_KEYS[table]
        id_column = ID_COLUMNS[table]
        min_ids = (
            df.filter("outcome = 'kept'")
            .groupBy(*unique_key)
            .agg(F.min(id_column).alias("first_id"))
        )
        outcome_expr = (
            f"if(outcome = 'kept' AND {id_column} > first_id, 'duplicate', outcome)"
        )
        df = skew_join(df, min_ids, unique_key, "left").withColumn(
            "outcome", F.expr(outcome_expr)
        )
    return df.select(*id_columns, "outcome")


def find_invalid_rows(catalog: Catalog) -> dict[str, DataFrame]:
    """Return the primary key and ``reason`` of each invalid row, per table.

    The reason is the first that applies: 'length' for a value over its maximum length, 'dangling'
    for a foreign key with no parent row, 'cascade' for a foreign key to an invalid row,
    'wrong_parent' for a commentary on another movie's song, and 'duplicate' for a unique key
    already used by a valid row with a lower id. An invalid link that is repeated is reported once.
    """
    validated: dict[str, DataFrame] = {}

    def validate_table(table: str) -> DataFrame:
        df = catalog.table(table)
        return stage(
            _validate_rows(
                df if table in ID_COLUMNS else df.distinct(), table, validated
            )
        )

    for level in _DEPENDENCY_LEVELS:
        validated.update(
            zip(level, map_concurrently(catalog.spark, validate_table, level))
        )
    return {
        table: df.filter("outcome <> 'kept'").selectExpr(
            *PRIMARY_KEYS[table], "outcome AS reason"
        )
        for table, df in validated.items()
    }
