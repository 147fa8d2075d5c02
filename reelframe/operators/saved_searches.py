"""Evaluate many saved searches in a single pass over the text.

A small set of searches is compiled into column expressions in the scan. For a larger set, an
Aho-Corasick automaton over the searches' literal substrings selects the candidate searches for
each row, also during the scan.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from operator import or_

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from reelframe.catalog import Catalog
from reelframe.functions.patterns import (
    matches_label_filters,
    like_pattern,
    longest_literal,
    contains_search_term,
)
from reelframe.operators.listings import TITLE_ORDER, cast_names, with_cast_list
from reelframe.operators.search import (
    HIT_COLUMNS,
    HIT_ORDER,
    with_movie_name,
    with_subject,
)
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import union_all
from reelframe.plans.numbering import Order, number_rows_per_group
from reelframe.plans.paging import MAX_PAGE_SIZE, MAX_TOP_K, PAGE_SIZE
from reelframe.plans.parallel import ensure_parallelism
from reelframe.plans.staging import stage
from reelframe.schemas import LABEL_FIELDS
from reelframe.session import overriding

MAX_COMPILED_SEARCHES = 100
SEARCHES_PER_SCAN = 100_000

# For rank limits up to this threshold, Spark applies the window limit per task before the shuffle.
_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

_SEARCH_SCHEMA = f"struct<search_id: bigint, pattern: string, {', '.join(f'{x}: string' for x in LABEL_FIELDS)}>"

_PASSES_FILTERS = " AND ".join(
    f"(coalesce(search.{label}, '') IN ('', {label}))" for label in LABEL_FIELDS
)


def validate_searches(searches: DataFrame, route: str) -> DataFrame:
    """Return the searches for ``route`` with pagination defaults and a ``reason`` if invalid."""
    with_defaults = searches.where(F.col("route") == route).fillna(
        {"page_skip": 0, "page_limit": PAGE_SIZE}
    )
    return with_defaults.selectExpr(
        "*",
        f"""CASE WHEN coalesce(term, '') = '' THEN 'empty_term'
                 WHEN page_skip < 0 THEN 'negative_skip'
                 WHEN page_limit NOT BETWEEN 1 AND {MAX_PAGE_SIZE} THEN 'limit_out_of_range'
            END AS reason""",
    )


class SearchMatcher:
    """Matches saved searches against rows. Every search must have a non-empty term."""

    def __init__(self, searches: DataFrame, max_compiled: int = MAX_COMPILED_SEARCHES):
        self._searches = searches.select("search_id", "term", *LABEL_FIELDS)
        head_rows = self._searches.limit(max_compiled + 1).collect()
        self._few = head_rows if len(head_rows) <= max_compiled else None

    def matches(
        self,
        rows: DataFrame,
        key: str,
        text_columns: list[str],
        filter_labels: bool = False,
    ) -> DataFrame:
        """Return each matching (search, row) pair with ``search_id`` and the non-text columns."""
        lowercased = ensure_parallelism(rows, key).withColumns(
            {column: F.lower(column) for column in text_columns}
        )
        if self._few is None:
            return self._through_automata(lowercased, text_columns, filter_labels).drop(
                *text_columns
            )

        ids_by_query = defaultdict(list)
        for search_id, term, *labels in self._few:
            ids_by_query[term, *(labels if filter_labels else (None, None))].append(
                f"{search_id}L"
            )
        match_exprs = []
        for (term, *labels), ids in ids_by_query.items():
            has_term = reduce(
                or_,
                (contains_search_term(F.col(column), term) for column in text_columns),
            )
            match_exprs.append(
                F.when(
                    matches_label_filters(*labels) & has_term,
                    F.expr(f"array({', '.join(ids)})"),
                )
            )
        query_matches = lowercased.withColumn(
            "ids", F.explode(F.array(*match_exprs).cast("array<array<bigint>>"))
        )
        return query_matches.withColumn("search_id", F.explode("ids")).drop(
            "ids", *text_columns
        )

    def _through_automata(
        self, lowercased: DataFrame, text_columns: list[str], filter_labels: bool
    ) -> DataFrame:
        """Evaluate each search only on rows that contain its longest literal substring."""
        term = F.col("term")
        pattern = F.when(term.rlike(r"[%_\\]"), like_pattern(term))
        search_specs = self._searches.select(
            longest_literal(term), "search_id", pattern, *LABEL_FIELDS
        )
        batches = batched(search_specs.toLocalIterator(), SEARCHES_PER_SCAN)
        candidates = union_all(
            [
                _find_candidate_matches(lowercased, text_columns, batch)
                for batch in batches
            ]
        )
        matches_pattern = " OR ".join(
            f"{column} LIKE search.pattern" for column in text_columns
        )
        filtered = candidates.where(_PASSES_FILTERS) if filter_labels else candidates
        return filtered.where(f"search.pattern IS NULL OR {matches_pattern}").select(
            *lowercased.columns, "search.search_id"
        )


def _find_candidate_matches(
    rows: DataFrame, text_columns: list[str], search_specs: Sequence[Row]
) -> DataFrame:
    """Return each row once per ``search`` whose literal occurs in one of its text columns.

    The literal is the first field of each row in ``search_specs``.
    """
    searches_by_literal = defaultdict(list)
    for literal, *search in search_specs:
        searches_by_literal[literal].append(tuple(search))
    wildcard_only_searches = searches_by_literal.pop("", [])
    result_type = ArrayType(DataType.fromDDL(_SEARCH_SCHEMA))

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for literal in searches_by_literal:
            automaton.add_word(literal, literal)
        automaton.make_automaton()

        def match_row(texts: list[str | None]) -> list[tuple]:
            matched_literals = {
                match
                for text in texts
                if text and searches_by_literal
                for _, match in automaton.iter(text)
            }
            return wildcard_only_searches + [
                search
                for literal in matched_literals
                for search in searches_by_literal[literal]
            ]

        for batch in batches:
            yield pa.array(
                map(match_row, batch.to_pylist()), to_arrow_type(result_type)
            )

    return rows.withColumn(
        "search",
        F.explode(F.arrow_udf(match_batches, result_type)(F.array(*text_columns))),
    )


def _paginate_matches(
    matches: DataFrame, searches: DataFrame, order: Order
) -> DataFrame:
    """Return each search's requested page of matches, staged so later joins know it is small.

    Each task keeps only the top-k matches per search. Pages that end beyond ``MAX_TOP_K`` fall
    back to a distributed sort.
    """
    page_bounds = searches.selectExpr(
        "search_id", "page_skip", "bigint(page_skip) + page_limit AS page_end"
    )
    is_deep_page = F.col("page_end") > MAX_TOP_K
    top_k, has_deep_pages = page_bounds.agg(
        F.max(F.when(~is_deep_page, F.col("page_end"))), F.max(is_deep_page)
    ).first()
    with_bounds = skew_join(matches, page_bounds, "search_id")
    if has_deep_pages:
        with_bounds = stage(with_bounds)
    position = F.row_number().over(Window.partitionBy("search_id").orderBy(*order))
    ranked = (
        with_bounds.where(~is_deep_page)
        .withColumn("position", position)
        .where(f"position <= {top_k or 1}")
        .withColumn("position", F.col("position").cast("bigint"))
    )
    if has_deep_pages:
        ranked = ranked.unionByName(
            number_rows_per_group(with_bounds.where(is_deep_page), "search_id", order)
        )
    page_rows = ranked.where("position > page_skip AND position <= page_end")
    with overriding(matches.sparkSession, _TOP_K_SETTING, MAX_TOP_K):
        return stage(page_rows.drop("page_skip", "page_end"))


def batch_search_movies(catalog: Catalog, searches: DataFrame) -> DataFrame:
    """Return the requested page for every valid saved search on the 'movies' route."""
    valid_searches = validate_searches(searches, "movies").where("reason IS NULL")
    matcher = SearchMatcher(valid_searches)
    movies = catalog.movies.select("movie_id", "movie_name", "director")
    direct_matches = matcher.matches(movies, "movie_id", ["movie_name", "director"])
    matched_actors = matcher.matches(catalog.cast_members, "cast_id", ["cast_name"])
    cast_matches = skew_join(catalog.movie_cast, matched_actors, "cast_id").drop(
        "cast_id"
    )
    matches = skew_join(
        direct_matches.unionByName(cast_matches).distinct(), movies, "movie_id"
    )
    page_rows = _paginate_matches(matches, valid_searches, TITLE_ORDER)
    return with_cast_list(
        page_rows, cast_names(catalog, page_rows.select("movie_id").distinct())
    ).select("search_id", "position", *movies.columns, "cast_list")


def find_matching_commentaries(
    catalog: Catalog, commentaries: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return one row per search and matching commentary of a stored movie, without the text."""
    matches = SearchMatcher(searches).matches(
        commentaries, "commentary_id", ["commentary_text"], filter_labels=True
    )
    return with_movie_name(catalog, matches)


def batch_search_commentaries(catalog: Catalog, searches: DataFrame) -> DataFrame:
    """Return the requested page for every valid saved search on the 'commentaries' route.

    Matches are ranked without their text, which is joined back only for the returned rows.
    """
    valid_searches = validate_searches(searches, "commentaries").where("reason IS NULL")
    matches = find_matching_commentaries(catalog, catalog.commentaries, valid_searches)
    page_rows = _paginate_matches(
        matches.select("search_id", *HIT_ORDER), valid_searches, HIT_ORDER
    )
    hits = skew_join(page_rows, catalog.commentaries, "commentary_id")
    return with_subject(catalog, hits).select("search_id", "position", *HIT_COLUMNS)
