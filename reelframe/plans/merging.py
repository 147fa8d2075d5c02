"""Table-agnostic merge operations (insert, patch, delete) and deduplication by key.

Deduplication uses aggregations rather than window functions, so partial aggregation reduces a hot
key to one row per task before the shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.plans.joins import Keys, as_key_list, skew_join


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, parts)


def first_per_key(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest value of SQL expression ``order_by``."""
    return _deduplicate_by_key(df, as_key_list(keys), "min_by", order_by)


def last_per_key(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``, including its nulls."""
    return _deduplicate_by_key(df, as_key_list(keys), "max_by", order_by)


def _deduplicate_by_key(
    df: DataFrame, keys: list[str], agg_func: str, order_by: str
) -> DataFrame:
    value_cols_sql = ", ".join(column for column in df.columns if column not in keys)
    deduped_df = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({value_cols_sql}), {order_by}) AS _winner")
    )
    return deduped_df.select(*keys, "_winner.*")


def last_non_null_per_key(
    df: DataFrame, key: str, fields: Sequence[str], order_by: str
) -> DataFrame:
    """Return the last non-null value of each field per key, ordered by ``order_by``."""
    return df.groupBy(key).agg(
        *(
            F.expr(
                f"max_by({field}, {order_by}) FILTER (WHERE {field} IS NOT NULL) AS {field}"
            )
            for field in fields
        )
    )


def exclude_keys(df: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Anti-join ``df`` against each key set on that set's columns. Null keys never match."""
    for keys_df in key_sets:
        df = skew_join(df, keys_df, keys_df.columns, "anti")
    return df


def find_matching_ids(
    df: DataFrame, id_column: str, key_sets: Sequence[DataFrame]
) -> DataFrame:
    """Return the IDs of rows matching any set of distinct keys, using one column-pruned scan."""
    for i, keys_df in enumerate(key_sets):
        df = skew_join(
            df, keys_df.withColumn(f"_hit{i}", F.lit(True)), keys_df.columns, "left"
        )
    return df.filter(" OR ".join(f"_hit{n}" for n in range(len(key_sets)))).select(
        id_column
    )


@dataclass(frozen=True)
class TableChange:
    """The change set a job applies to one table, excluding unchanged rows.

    Attributes:
        inserts: rows to insert.
        patches: partial updates, one row per key. The first column is the key; non-null values in
            the other columns overwrite the table columns of the same name.
        deletes: sets of distinct keys; existing rows that match any of them are deleted.
        truncate: whether to delete all existing rows.
    """

    inserts: DataFrame | None = None
    patches: DataFrame | None = None
    deletes: Sequence[DataFrame] = ()
    truncate: bool = False

    @property
    def touched_keys(self) -> list[DataFrame]:
        """The patch and delete keys, as one DataFrame per combination of key columns."""
        patch_key_sets = (
            []
            if self.patches is None
            else [self.patches.select(self.patches.columns[0])]
        )
        key_sets_by_columns = defaultdict(list)
        for keys_df in (*patch_key_sets, *self.deletes):
            key_sets_by_columns[tuple(keys_df.columns)].append(keys_df)
        return list(map(union_all, key_sets_by_columns.values()))

    def then_deleting(
        self, key_sets: Sequence[DataFrame], existing_keys_df: DataFrame | None = None
    ) -> "TableChange":
        """Return this change followed by deletes, which also apply to its inserts.

        If given, ``existing_keys_df`` identifies the existing rows that match ``key_sets`` by their
        own key, and is used to delete them instead.
        """
        inserts = None if self.inserts is None else exclude_keys(self.inserts, key_sets)
        deletes = key_sets if existing_keys_df is None else [existing_keys_df]
        return replace(self, inserts=inserts, deletes=[*self.deletes, *deletes])

    def apply(self, target_df: DataFrame) -> DataFrame:
        """Apply the change to a table. Deletes on the patch key share the patch join's shuffle."""
        patch_key = None if self.patches is None else self.patches.columns[:1]
        other_deletes = [
            keys_df for keys_df in self.deletes if keys_df.columns != patch_key
        ]
        df = (
            target_df.limit(0)
            if self.truncate
            else exclude_keys(target_df, other_deletes)
        )
        if self.patches is not None:
            key, *fields = self.patches.columns
            for keys_df in self.deletes:
                if keys_df.columns == patch_key:
                    df = df.join(keys_df, key, "anti")
            patches_df = self.patches.selectExpr(
                key, f"struct({', '.join(fields)}) AS _patch"
            )
            df = df.join(patches_df, key, "left").selectExpr(
                *(
                    (
                        f"coalesce(_patch.{column}, {column}) AS {column}"
                        if column in fields
                        else column
                    )
                    for column in target_df.columns
                )
            )
        return df if self.inserts is None else df.unionByName(self.inserts)


def build_upsert(df: DataFrame, keys: Keys) -> TableChange:
    """Build a full-row upsert: each row replaces the existing row with the same key, if any."""
    return TableChange(inserts=df, deletes=[df.select(*as_key_list(keys))])
