"""Catalog counts, profiles and sketches, each computed in one scan with partial aggregation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.plans.merging import union_all
from reelframe.plans.numbering import number_rows
from reelframe.plans.paging import Page
from reelframe.schemas import CATALOG_TABLES, STRING

REPORT_MOVIE_LIMIT = 5

# 2^14 HyperLogLog registers give a standard error of about 0.8% at 8 KB per sketch.
SKETCH_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _count_by_table(tables: dict[str, DataFrame], *keys: str) -> DataFrame:
    tagged = [
        df.selectExpr(*keys, f"{i} AS source") for i, df in enumerate(tables.values())
    ]
    count_exprs = (
        F.expr(f"count_if(source = {i}) AS {name}") for i, name in enumerate(tables)
    )
    return union_all(tagged).groupBy(*keys).agg(*count_exprs)


def count_table_rows(
    catalog: Catalog, tables: Sequence[str] = tuple(CATALOG_TABLES)
) -> DataFrame:
    """Return a single row with the row count of each table."""
    return _count_by_table({name: catalog.table(name) for name in tables})


def catalog_stats(catalog: Catalog) -> DataFrame:
    """Return a single row with the counts of movies, songs, actors and commentaries."""
    return count_table_rows(
        catalog, ("movies", "songs", "cast_members", "commentaries")
    )


def with_child_counts(movies: DataFrame, **child_tables: DataFrame) -> DataFrame:
    """Add a column per child table with the number of its rows that reference each movie."""
    with_counts = movies.join(
        _count_by_table(child_tables, "movie_id"), "movie_id", "left"
    )
    return with_counts.fillna(0, list(child_tables))


def build_movie_overview(
    catalog: Catalog, **extra_child_tables: DataFrame
) -> DataFrame:
    """Return every movie with its ``cast_links``, ``songs`` and ``commentaries`` counts."""
    return with_child_counts(
        catalog.movies,
        cast_links=catalog.movie_cast,
        songs=catalog.songs,
        commentaries=catalog.commentaries,
        **extra_child_tables,
    )


def count_movies_per_year(catalog: Catalog) -> DataFrame:
    """Count movies per release year. Movies without a date are grouped under a null year."""
    by_year = catalog.movies.groupBy(F.expr("year(release_date) AS release_year"))
    return by_year.agg(F.expr("count(*) AS num_movies"))


def build_catalog_report(catalog: Catalog) -> DataFrame:
    """Build the 'counts', 'years' and 'earliest' report sections, each numbered by ``position``."""
    stats = catalog_stats(catalog)
    stack_args = ", ".join(
        f"{position}L, '{name}', {name}"
        for position, name in enumerate(stats.columns, 1)
    )
    yearly_counts = count_movies_per_year(catalog).withColumnRenamed(
        "num_movies", "total"
    )
    movies = catalog.movies.selectExpr("release_date", "movie_name AS name", "director")
    sections = {
        "counts": stats.selectExpr(
            f"stack({len(stats.columns)}, {stack_args}) AS (position, name, total)"
        ),
        "years": number_rows(yearly_counts, [F.asc_nulls_last("release_year")]),
        "earliest": Page(limit=REPORT_MOVIE_LIMIT).of(
            movies, list(map(F.asc_nulls_last, movies.columns))
        ),
    }
    tagged_sections = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sections
    ).selectExpr(
        "section",
        "int(position) AS position",
        "name",
        "release_year",
        "release_date",
        "director",
        "total",
    )


def profile_columns(catalog: Catalog) -> DataFrame:
    """Return the row count, null count and total text length of every column.

    Used to reconcile a copy of the catalog with its source.
    """

    def profile_table(table_name: str) -> DataFrame:
        table = catalog.table(table_name)
        column_stats_sql = ", ".join(
            f"""struct('{table_name}' AS table_name,
                       '{column.name}' AS column_name,
                       '{column.dataType.simpleString()}' AS data_type,
                       count(*) AS row_count,
                       count_if({column.name} IS NULL) AS null_count,
                       {_total_length_sql(column.name, column.dataType == STRING)} AS total_chars)"""
            for column in table.schema
        )
        return table.selectExpr(f"array({column_stats_sql}) AS columns").selectExpr(
            "inline(columns)"
        )

    return union_all([profile_table(name) for name in CATALOG_TABLES])


def _total_length_sql(column: str, is_text: bool) -> str:
    return f"coalesce(sum(length({column})), 0)" if is_text else "bigint(NULL)"


def estimate_coverage(commentaries: DataFrame) -> DataFrame:
    """Estimate distinct movie and song counts per language and type, per language and overall.

    Subtotals merge the finest-grained HLL sketches, so each row is sketched only once.
    """
    sketches = commentaries.groupBy("language", "commentary_type").agg(
        F.expr("count(*) AS texts"),
        F.expr(f"hll_sketch_agg(movie_id, {SKETCH_PRECISION}) AS movie_sketch"),
        F.expr(f"hll_sketch_agg(song_id, {SKETCH_PRECISION}) AS song_sketch"),
    )
    rollup_exprs = [
        F.expr("coalesce(sum(texts), 0) AS commentaries"),
        F.expr("hll_sketch_estimate(hll_union_agg(movie_sketch)) AS movies"),
        F.expr("hll_sketch_estimate(hll_union_agg(song_sketch)) AS songs"),
    ]
    grouping_sets = [("language", "commentary_type"), ("language",)]
    subtotals = sketches.groupingSets(grouping_sets, "language", "commentary_type").agg(
        *rollup_exprs
    )
    return subtotals.unionByName(sketches.agg(*rollup_exprs), allowMissingColumns=True)


def compute_length_quantiles(commentaries: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 text length per type and language."""
    lengths = commentaries.selectExpr(
        "commentary_type", "language", "length(commentary_text) AS n"
    )
    summary = lengths.groupBy("commentary_type", "language").agg(
        F.expr("count(*) AS commentaries"),
        F.expr("max(n) AS max_length"),
        F.expr(
            f"percentile_approx(n, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
        ),
    )
    return summary.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
