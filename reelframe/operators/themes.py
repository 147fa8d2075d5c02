"""Cross-lingual topic modeling that discovers themes without translation.

A standard topic model would cluster this corpus by language. Here each movie has one theme, and
each theme has a separate word distribution per language, so the model only has to explain why a
movie's texts favour some words over others in the same language. Movies with texts in several
languages align those distributions.

Power iteration finds the principal components of the variation between movies. These initialize
expectation-maximization (EM), which tends to merge some themes and split others when initialized
randomly. The model is a table with one vector per (language, term), and each iteration of either
method multiplies it by the blocks of the sparse movie-term matrix. Only small matrices, sized by
the number of themes, are collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.functions.text import terms
from reelframe.plans.joins import anti_join, skew_join
from reelframe.plans.parallel import estimate_shard_count, ensure_parallelism
from reelframe.plans.sparse import SparseMatrix, pack_array, single_row_scan_batches
from reelframe.plans.staging import stage, stage_with_metrics
from reelframe.sources.tables import empty_table

NUM_THEMES = 12
POWER_ITERATIONS = 4
REFINEMENT_ITERATIONS = 3
KEYWORDS_PER_LANGUAGE = 5

# Pseudocounts for additive smoothing, which keeps rare terms from dominating.
_THEME_SMOOTHING = 2.0
_AXIS_SMOOTHING = 10.0
# A movie reaches full weight at this many terms; more text does not increase its confidence.
_SUFFICIENT_TEXT_SIZE = 40.0
# Summed values are rounded to multiples of 1 / scale, so sums do not depend on evaluation order.
_FIXED_POINT_SCALE = 4096
_CENTROID_ITERATIONS = 5
# Initial theme scores are scaled down by this factor so that EM can still override them.
_INITIAL_CONFIDENCE = 0.3
# Term counting is split across tasks for movies with more bytes of text than this.
_LARGE_MOVIE_BYTES = 1 << 20

_TERM_COUNTS_SCHEMA = """weights binary, movie_id_places binary, term_id_places binary,
    movie_id_keys array<bigint>, terms array<struct<language: string, term: string, total: bigint>>,
    amounts array<struct<movie_id: bigint, language: string, amount: bigint>>"""
_TAGS_SCHEMA = (
    "movie_id bigint, theme_id int, confidence double, languages array<string>"
)
_KEYWORDS_SCHEMA = "theme_id int, language string, keywords array<string>"


class ThemeResult(NamedTuple):
    """The output of theme discovery.

    Attributes:
        tags: ``movie_id``, ``theme_id`` and ``confidence`` of every movie with at least one term,
            and its ``languages`` in descending order of text volume.
        keywords: the most salient ``keywords`` per ``theme_id`` and ``language``.
    """

    tags: DataFrame
    keywords: DataFrame


def _to_matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten() if pa.types.is_list(column.type) else column
    return values.to_numpy().reshape(len(column), -1)


def _apply_vector_udf(func: Callable[..., np.ndarray], *columns: str) -> Column:
    """Build a vector column with an Arrow UDF that passes each column to ``func`` as a matrix."""

    def apply(batch: pa.Array) -> pa.Array:
        result = (
            np.rint(func(*map(_to_matrix, batch.flatten())) * _FIXED_POINT_SCALE)
            / _FIXED_POINT_SCALE
        )
        rows = pa.FixedSizeListArray.from_arrays(result.ravel(), result.shape[1])
        return rows.cast(pa.list_(pa.float64()))

    return F.arrow_udf(apply, "array<double>")(F.struct(*columns))


def _weighted_sum(weight_sql: str, dim: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({weight_sql} * vector[{i}])' for i in range(dim))})"
    )


def _sum_over_batches(
    model: DataFrame, func: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the small array ``func(vector, total)`` over all batches and return it flattened."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.ravel(
            sum((func(*map(_to_matrix, batch.columns)) for batch in batches), 0.0)
        )
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    partial_sums = model.select("vector", "total").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("cell").sum("value").collect())
        ]
    )


def _factorize_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's index into the distinct pairs, and those pairs' left and right codes."""
    base = int(right_codes.max()) + 1
    encoded = pa.array(
        left_codes.astype(np.int64) * base + right_codes
    ).dictionary_encode()
    return encoded.indices.to_numpy(), *np.divmod(encoded.dictionary.to_numpy(), base)


def _count_shard_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a shard's block of the movie-term matrix, with total weights by term and by movie."""
    batches = [batch for batch in batches if len(batch["terms"].flatten())]
    if not batches:
        return
    texts = pa.concat_batches(batches)
    row_idx = pc.list_parent_indices(texts["terms"]).to_numpy()
    movies, languages, words = (
        column.dictionary_encode(null_encoding="encode")
        for column in (texts["movie_id"], texts["language"], texts["terms"].flatten())
    )
    term_idx, language_idx, word_idx = _factorize_pairs(
        languages.indices.to_numpy()[row_idx], words.indices.to_numpy()
    )
    entry_idx, movie_idx, term_idx = _factorize_pairs(
        movies.indices.to_numpy()[row_idx], term_idx
    )
    # Log-scale the weights: each (movie, term) entry gets the bit length of its document count.
    _, weights = np.frexp(np.bincount(entry_idx, texts["count"].to_numpy()[row_idx]))
    group_idx, group_movie_idx, group_language_idx = _factorize_pairs(
        movie_idx, language_idx[term_idx]
    )
    term_totals = {
        "language": languages.dictionary.take(language_idx),
        "term": words.dictionary.take(word_idx),
        "total": np.bincount(term_idx, weights).astype(np.int64),
    }
    movie_language_totals = {
        "movie_id": movies.dictionary.take(group_movie_idx),
        "language": languages.dictionary.take(group_language_idx),
        "amount": np.bincount(group_idx, weights).astype(np.int64),
    }
    list_columns = {
        "movie_id_keys": movies.dictionary,
        "terms": pa.record_batch(term_totals).to_struct_array(),
        "amounts": pa.record_batch(movie_language_totals).to_struct_array(),
    }
    packed_columns = {
        "weights": weights,
        "movie_id_places": movie_idx,
        "term_id_places": term_idx,
    }
    yield pa.record_batch(
        {name: pack_array(values) for name, values in packed_columns.items()}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
    )


def _build_term_counts(catalog: Catalog) -> DataFrame:
    """Build the weighted movie-term matrix for stored movies, in blocks of bounded size."""
    texts = catalog.commentaries.filter("movie_id IS NOT NULL")
    total_bytes = F.expr("sum(octet_length(commentary_text)) AS bytes")
    movie_sizes = stage(texts.groupBy("movie_id").agg(total_bytes))
    # Unlike the full movies table, these sets are usually small enough to avoid shuffling texts.
    unknown_movies = stage(
        anti_join(movie_sizes.select("movie_id"), catalog.movies, "movie_id")
    )
    large_movies = stage(
        movie_sizes.filter(f"bytes > {_LARGE_MOVIE_BYTES}").select("movie_id")
    )
    texts = skew_join(
        ensure_parallelism(texts, "commentary_id"), unknown_movies, "movie_id", "anti"
    )
    texts = texts.withColumn("language", F.expr("lower(trim(language))"))
    distinct_terms = F.array_distinct(terms("commentary_text"))
    small_movie_terms = skew_join(texts, large_movies, "movie_id", "anti").withColumn(
        "terms", distinct_terms
    )
    small_movie_terms = small_movie_terms.selectExpr(
        "movie_id", "language", "terms", "1L AS count", "0 AS slice"
    )
    large_movie_terms = (
        skew_join(texts, large_movies, "movie_id", "semi")
        .withColumn("term", F.explode(distinct_terms))
        .groupBy("movie_id", "language", "term")
        .count()
        .selectExpr(
            "movie_id",
            "language",
            "array(term) AS terms",
            "count",
            "hash(term) AS slice",
        )
    )
    shards = small_movie_terms.union(large_movie_terms).repartition(
        estimate_shard_count(catalog.commentaries), "movie_id", "slice"
    )
    shards = shards.selectExpr(
        "bigint(movie_id) AS movie_id", "language", "terms", "count"
    )
    return shards.mapInArrow(_count_shard_terms, _TERM_COUNTS_SCHEMA).selectExpr(
        "*",
        "transform(terms, used -> xxhash64(used.language, used.term)) AS term_id_keys",
        "spark_partition_id() AS piece",
    )


class _Corpus(SparseMatrix):
    """The sparse movie-term matrix. A model is ``vocabulary`` plus a ``vector`` column."""

    def __init__(self, uses: DataFrame):
        by_movie_language = uses.selectExpr("inline(amounts)").groupBy(
            "movie_id", "language"
        )
        term_totals = uses.selectExpr("inline(terms)").groupBy("language", "term")
        term_totals = term_totals.agg(F.expr("sum(total) AS total"))
        with single_row_scan_batches(uses.sparkSession):
            self.amounts = stage(by_movie_language.agg(F.expr("sum(amount) AS amount")))
            self.vocabulary, metrics = stage_with_metrics(
                term_totals.selectExpr("xxhash64(language, term) AS term_id", "*"),
                mass="sum(total)",
            )
        self.mass = metrics["mass"]
        super().__init__(uses, ("movie_id", "term_id"))

    def movies(self, model: DataFrame, dim: int, activation: Callable) -> DataFrame:
        """Compute movie vectors by applying ``activation`` to term vector sums and term counts."""
        movie_sums = self.times(model, "term_id", dim)
        return movie_sums.select(
            "movie_id", _apply_vector_udf(activation, "vector", "size").alias("vector")
        )

    def step(self, model: DataFrame, dim: int, activation: Callable) -> DataFrame:
        """Run one iteration: for each term, sum the vectors of the movies that contain it."""
        term_sums = self.times(self.movies(model, dim, activation), "movie_id", dim)
        return self.vocabulary.join(term_sums.drop("size"), "term_id")


def _with_language_totals(model: DataFrame, weight_sql: str, dim: int) -> DataFrame:
    """Add the per-language weighted vector sum (``sums``) and ``language_total`` to each term."""
    language_totals = model.groupBy("language").agg(
        _weighted_sum(weight_sql, dim).alias("sums"),
        F.expr("sum(total) AS language_total"),
    )
    return skew_join(model, language_totals, "language")


def _compute_principal_axes(
    corpus: _Corpus, term_vectors: DataFrame, dim: int, num_components: int
) -> DataFrame:
    """Project term vectors onto their top ``num_components`` whitened principal components.

    Vectors are centred per language first, so the components do not capture language.
    """
    with_totals = _with_language_totals(stage(term_vectors), "total", dim)

    def centre_and_project(projection: np.ndarray) -> DataFrame:
        projected = _apply_vector_udf(
            lambda v, sums, n: (v - sums / n) @ projection,
            "vector",
            "sums",
            "language_total",
        )
        return with_totals.withColumn("vector", projected)

    moments = _sum_over_batches(
        centre_and_project(np.eye(dim)),
        lambda vectors, total: (vectors * total).T @ vectors,
    )
    eigenvectors, variances, _ = np.linalg.svd(moments.reshape(dim, dim) / corpus.mass)
    return centre_and_project(
        (eigenvectors / np.sqrt(variances + _FIXED_POINT_SCALE**-2))[:, :num_components]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _find_extreme_vector(
    axes: DataFrame, residual_projection: np.ndarray
) -> np.ndarray:
    """Return the term vector with the largest weighted squared norm in the residual subspace."""

    def score_residuals(vectors: np.ndarray, total: np.ndarray) -> np.ndarray:
        return total * np.square(vectors @ residual_projection).sum(
            axis=1, keepdims=True
        )

    scored = axes.withColumn(
        "reach", _apply_vector_udf(score_residuals, "vector", "total")
    )
    return np.array(scored.orderBy(F.desc("reach"), "term_id").first()["vector"])


def _compute_centroid_update(
    centres: np.ndarray, vectors: np.ndarray, total: np.ndarray
) -> np.ndarray:
    points = np.rint(vectors * np.sqrt(total))
    similarity = np.rint(centres @ points.T)
    return ((similarity == similarity.max(axis=0)) * similarity**2) @ points


def _initialize_themes(axes: DataFrame, themes: int) -> DataFrame:
    """Initialize themes by clustering term vectors by direction, seeded with the extreme terms."""
    seeds = []
    residual_projection = np.eye(themes - 1)
    for _ in range(themes - 1):
        seeds.append(_l2_normalize(_find_extreme_vector(axes, residual_projection)))
        direction = _l2_normalize(seeds[-1] @ residual_projection)
        residual_projection = residual_projection - np.outer(direction, direction)
    centres = _l2_normalize(np.array([*seeds, -sum(seeds)]))
    for _ in range(_CENTROID_ITERATIONS):
        centres = _l2_normalize(
            _sum_over_batches(axes, partial(_compute_centroid_update, centres)).reshape(
                centres.shape
            )
        )
    return axes.withColumn(
        "vector",
        _apply_vector_udf(lambda v: _INITIAL_CONFIDENCE * v @ centres.T, "vector"),
    )


def _compute_memberships(log_lifts: np.ndarray, size: np.ndarray) -> np.ndarray:
    logits = log_lifts * np.minimum(1, _SUFFICIENT_TEXT_SIZE / size)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_log_lift(counts: DataFrame, themes: int) -> DataFrame:
    """Compute the log ratio of each term's probability in each theme to that in its language."""

    def compute_lift(
        observed: np.ndarray,
        sums: np.ndarray,
        total: np.ndarray,
        language_total: np.ndarray,
    ) -> np.ndarray:
        expected = sums * total / language_total
        return (observed + _THEME_SMOOTHING) / (
            expected + _THEME_SMOOTHING
        ) + 1 / _FIXED_POINT_SCALE

    lifts = _with_language_totals(stage(counts), "1", themes).withColumn(
        "counts", F.col("vector")
    )
    lifts = lifts.withColumn(
        "vector",
        _apply_vector_udf(compute_lift, "counts", "sums", "total", "language_total"),
    )
    lifts = _with_language_totals(
        stage(lifts.drop("sums", "language_total")), "total", themes
    )
    normalized = _apply_vector_udf(
        lambda v, sums, n: np.log(v * n / sums), "vector", "sums", "language_total"
    )
    return lifts.withColumn("vector", normalized)


def _extract_keywords(model: DataFrame) -> DataFrame:
    scored = model.selectExpr(
        "language",
        "term",
        "posexplode(zip_with(counts, vector, (uses, lift) -> uses * lift)) AS (place, salience)",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY place, language ORDER BY salience DESC, term)"
    )
    top_terms = scored.withColumn("rank", F.expr(rank_sql)).filter(
        f"rank <= {KEYWORDS_PER_LANGUAGE}"
    )
    keywords = top_terms.groupBy("place", "language").agg(
        F.expr("sort_array(collect_list(struct(rank, term))).term AS keywords")
    )
    return keywords.selectExpr("place + 1 AS theme_id", "language", "keywords")


def _tag_movies(corpus: _Corpus, model: DataFrame, themes: int) -> DataFrame:
    languages = corpus.amounts.groupBy("movie_id").agg(
        F.expr(
            "sort_array(collect_list(struct(-amount, language))).language AS languages"
        )
    )
    tags = corpus.movies(model, themes, _compute_memberships).selectExpr(
        "movie_id",
        "int(array_position(vector, array_max(vector))) AS theme_id",
        "array_max(vector) AS confidence",
    )
    return tags.join(languages, "movie_id")


def _fit_model(corpus: _Corpus, themes: int) -> DataFrame:
    dim = 2 * themes
    random_init_sql = (
        f"transform(sequence(1, {dim}), axis -> hash(term_id, axis) % 1024 / 1024)"
    )
    term_vectors = corpus.vocabulary.withColumn("vector", F.expr(random_init_sql))
    smoothed_mean = _apply_vector_udf(
        lambda sums, total: sums / (total + _AXIS_SMOOTHING), "vector", "total"
    )
    for _ in range(POWER_ITERATIONS):
        axes = _compute_principal_axes(corpus, term_vectors, dim, dim)
        term_sums = corpus.step(
            axes, dim, lambda sums, size: sums / (size + _SUFFICIENT_TEXT_SIZE)
        )
        term_vectors = term_sums.withColumn("vector", smoothed_mean)
    model = _initialize_themes(
        stage(_compute_principal_axes(corpus, term_vectors, dim, themes - 1)), themes
    )
    for _ in range(REFINEMENT_ITERATIONS):
        model = _compute_log_lift(
            corpus.step(model, themes, _compute_memberships), themes
        )
    return model


def discover_themes(catalog: Catalog, themes: int = NUM_THEMES) -> ThemeResult:
    """Fit ``themes`` themes to the commentaries of stored movies, and tag each movie with one."""
    if themes < 2:
        raise ValueError(f"there must be at least 2 themes, got {themes}")
    term_counts, metrics = stage_with_metrics(_build_term_counts(catalog))
    if not metrics["rows"]:
        return ThemeResult(
            empty_table(catalog.spark, _TAGS_SCHEMA),
            empty_table(catalog.spark, _KEYWORDS_SCHEMA),
        )
    with _Corpus(term_counts) as corpus:
        model = _fit_model(corpus, themes)
        return ThemeResult(
            stage(_tag_movies(corpus, model, themes)), _extract_keywords(model)
        )
