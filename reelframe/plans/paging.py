"""Offset/limit pagination for ordered results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.plans.numbering import Order, number_rows
from reelframe.plans.staging import freeze

PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Top-k sends skip + limit rows from every task to a single task, so deeper pages use a full sort.
MAX_TOP_K = 2_000


@dataclass(frozen=True)
class Page:
    """A page of up to ``limit`` rows at offset ``skip``; unbounded if ``limit`` is None."""

    skip: int = 0
    limit: int | None = PAGE_SIZE
    max_limit: int = MAX_PAGE_SIZE

    def __post_init__(self):
        if self.skip < 0:
            raise ValueError(f"skip must not be negative, got {self.skip}")
        if self.limit is not None and not 1 <= self.limit <= self.max_limit:
            raise ValueError(
                f"limit must be between 1 and {self.max_limit}, got {self.limit}"
            )

    def of(self, rows: DataFrame, order_by: Order) -> DataFrame:
        """Return this page of ``rows``, with each row's ``position`` in the full ordered result."""
        if self.limit is None or self.skip + self.limit > MAX_TOP_K:
            return self.cut(number_rows(rows, order_by))
        page_df = rows.orderBy(*order_by).offset(self.skip).limit(self.limit)
        # Spark optimizes away a redundant limit, which would leave the page in multiple partitions.
        page_df = page_df.coalesce(1).sortWithinPartitions(*order_by)
        return freeze(
            page_df.withColumn(
                "position", F.monotonically_increasing_id() + self.skip + 1
            )
        )

    def cut(self, numbered_df: DataFrame) -> DataFrame:
        """Filter a DataFrame that already has a ``position`` column to this page."""
        remaining_df = (
            numbered_df.filter(f"position > {self.skip}") if self.skip else numbered_df
        )
        return (
            remaining_df
            if self.limit is None
            else remaining_df.filter(f"position <= {self.skip + self.limit}")
        )


def page_number_sql(page_size: int) -> str:
    """Return a SQL expression for the 1-based page number of a row's ``position``."""
    return f"(position - 1) DIV {page_size} + 1 AS page"
