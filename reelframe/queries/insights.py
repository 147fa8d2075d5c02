"""Graph analytics and machine learning queries over cast links and commentary text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.jobs import learning
from reelframe.operators import credit_graph, overlaps
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import new_staging_path
from reelframe.sources.tables import read_table


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of actors who co-starred repeatedly, with the years their shared movies span."""
    return overlaps.costar_pairs(Catalog.from_folder(spark, data_dir))


def similar_cast_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies with nearly identical casts, such as dubbed or retitled copies."""
    return overlaps.similar_cast_movies(Catalog.from_folder(spark, data_dir))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most credited actor."""
    return credit_graph.compute_costar_distance(Catalog.from_folder(spark, data_dir))


def actor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the graph of shared movies."""
    return credit_graph.compute_actor_pagerank(Catalog.from_folder(spark, data_dir))


def suggest_commentary_labels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the language and type of each commentary in the holdout set."""
    commentaries = read_table(spark, data_dir, "commentaries")
    snapshot = learning.run_label_training(
        commentaries, out or new_staging_path(spark, "labels")
    )
    return snapshot.read(learning.LABEL_SUGGESTIONS)


def suggest_missing_cast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recommend ten actors per movie who may be missing from its cast list."""
    catalog = Catalog.from_folder(spark, data_dir)
    snapshot = learning.run_cast_suggestions(
        catalog, out or new_staging_path(spark, "casts")
    )
    return snapshot.read(learning.CAST_SUGGESTIONS)


def movie_themes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each movie's theme and keywords in its languages, or nulls if it has no text."""
    catalog = Catalog.from_folder(spark, data_dir)
    snapshot = learning.run_theme_discovery(
        catalog, out or new_staging_path(spark, "themes")
    )
    tags = snapshot.read(learning.THEME_TAGS)
    exploded_tags = tags.selectExpr(
        "* EXCEPT (languages)", "posexplode(languages) AS (place, language)"
    )
    sorted_keywords_expr = "sort_array(collect_list(struct(place, keywords)))"
    themes = (
        skew_join(
            exploded_tags,
            snapshot.read(learning.THEME_KEYWORDS),
            ["language", "theme_id"],
        )
        .groupBy("movie_id", "theme_id", "confidence")
        .agg(F.expr(f"flatten({sorted_keywords_expr}.keywords) AS keywords"))
    )
    return catalog.movies.select("movie_id", "movie_name").join(
        themes, "movie_id", "left"
    )
