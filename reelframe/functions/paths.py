"""Filters and sort keys for the files loaded from a directory tree.

All expressions read ``file_path``, which is relative to the base directory and ``/``-separated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load depths: the base directory holds one movie (0), one year (1) or all years (2).
DEPTHS = (0, 1, 2)

# SQL sort key that orders files by modification time, which determines precedence in feeds.
ARRIVAL_ORDER = "struct(modified_at, file_path)"


def is_yaml() -> Column:
    """Match files with the exact extension ``.yaml``; ``.yml`` and ``.YAML`` are excluded."""
    return F.col("file_path").endswith(".yaml")


def folder_depth() -> Column:
    """Return a file's directory depth relative to the base directory."""
    return F.expr("length(file_path) - length(replace(file_path, '/'))")


def is_yaml_in_base_folder() -> Column:
    """Match YAML files directly in the base directory."""
    return is_yaml() & (folder_depth() == 0)


def is_yaml_at_depth(depth: int) -> Column:
    """Match YAML files ``depth`` or ``depth + 1`` levels below the base directory."""
    if depth not in DEPTHS:
        raise ValueError(f"depth must be one of {DEPTHS}, got {depth!r}")
    return is_yaml() & folder_depth().between(depth, depth + 1)


def path_sort_key() -> Column:
    """Return a key that sorts paths segment by segment, so ``a/z`` comes before ``a b/c``."""
    return F.expr("replace(file_path, '/', chr(0))")
