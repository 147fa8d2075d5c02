"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOUBLE_PRECISION_BITS = 53


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def hash_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(*values), 64 - _DOUBLE_PRECISION_BITS
    ) / float(1 << _DOUBLE_PRECISION_BITS)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not guarantee single evaluation for expressions referenced inside lambdas.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array column using ``combine``.

    Each pass doubles the range that an element covers, so the cost is O(n log n), whereas appending
    to an accumulator would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_step)

    return bind_once(values, scan)
