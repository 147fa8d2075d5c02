"""Test graph metrics against brute force, and ML models against held-out or synthetic data."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import pytest

from reelframe import Catalog
from reelframe.operators.credit_graph import (
    CreditGraph,
    compute_costar_distance,
    get_valid_links,
)
from reelframe.operators.label_suggestions import LabelModel
from reelframe.operators.overlaps import costar_pairs, similar_cast_movies
from reelframe.operators.themes import discover_themes
from reelframe.queries import curation, insights
from reelframe.sources.snapshots import Snapshot
from reelframe.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    get_final_plan,
    create_table_df,
    collect_rows,
    write_tables,
)


def get_cast_links(data) -> list[tuple[int, int]]:
    movies = {row["movie_id"] for row in data.rows("movies")}
    actors = {row["cast_id"] for row in data.rows("cast_members")}
    pairs = (tuple(row.values()) for row in data.rows("movie_cast"))
    return [
        (movie, actor) for movie, actor in pairs if movie in movies and actor in actors
    ]


def build_adjacency_sets(links) -> tuple[dict[int, set], dict[int, set]]:
    cast_by_movie = defaultdict(set)
    movies_by_actor = defaultdict(set)
    for movie, actor in links:
        cast_by_movie[movie].add(actor)
        movies_by_actor[actor].add(movie)
    return cast_by_movie, movies_by_actor


def test_costar_distance_matches_breadth_first_search(spark, data):
    cast_by_movie, movies_by_actor = build_adjacency_sets(get_cast_links(data))
    queue = [
        min(movies_by_actor, key=lambda actor: (-len(movies_by_actor[actor]), actor))
    ]
    distances = {queue[0]: 0}
    for actor in queue:
        for costar in (
            set().union(*(cast_by_movie[movie] for movie in movies_by_actor[actor]))
            - distances.keys()
        ):
            distances[costar] = distances[actor] + 1
            queue.append(costar)
    expected = [
        (*row.values(), distances.get(row["cast_id"]))
        for row in data.rows("cast_members")
    ]
    assert_same_rows(insights.costar_distance(spark, data.folder), expected)


def test_costar_distance_is_null_without_links(spark):
    actors = create_table_df(
        spark, "cast_members", [{"cast_id": 1, "cast_name": "Alone"}]
    )
    assert_same_rows(
        compute_costar_distance(Catalog.of(spark, cast_members=actors)),
        [(1, "Alone", None)],
    )


def test_pagerank_matches_twenty_power_iterations(spark, data):
    cast_by_movie, movies_by_actor = build_adjacency_sets(get_cast_links(data))
    scores = dict.fromkeys(movies_by_actor, 1 / len(movies_by_actor))
    for _ in range(20):
        contributions = {
            movie: sum(scores[a] / len(movies_by_actor[a]) for a in cast) / len(cast)
            for movie, cast in cast_by_movie.items()
        }
        scores = {
            actor: 0.15 / len(movies_by_actor)
            + 0.85 * sum(map(contributions.get, movies_by_actor[actor]))
            for actor in movies_by_actor
        }
    actual = collect_rows(insights.actor_rank(spark, data.folder))
    assert {row["cast_id"]: row["score"] for row in actual} == pytest.approx(
        scores, rel=1e-9
    )
    assert all(
        row["movie_count"] == len(movies_by_actor[row["cast_id"]]) for row in actual
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_step_traverses_each_edge_of_a_salted_hub_once(awkward, catalog):
    with CreditGraph(get_valid_links(catalog), slice_links=2) as graph:
        messages_df = graph.step(
            graph.actors.selectExpr("*", "cast_id AS sender"), "cast_id"
        )
        assert_same_rows(
            messages_df.select("movie_id", "sender"), get_cast_links(awkward)
        )
        plan_above_cache_scan = get_final_plan(messages_df).split("InMemoryTableScan")[
            0
        ]
        assert "SortMergeJoin" in plan_above_cache_scan
        assert "Exchange" not in plan_above_cache_scan


def test_skewed_movie_and_actor_do_not_cause_pair_explosion(spark):
    """Enumerating all pairs for either hot key would produce twenty billion rows."""
    size = 200_000
    ids = spark.range(1, size + 1)
    hot_movie_links = ids.selectExpr("1L AS movie_id", "id AS cast_id")
    hot_actor_links = ids.selectExpr("id AS movie_id", "1L AS cast_id")
    same_id_links = ids.selectExpr("id AS movie_id", "id AS cast_id")
    next_id_links = ids.selectExpr("id + 1 AS movie_id", "id AS cast_id")
    identical_cast_links = spark.createDataFrame(
        [(10, 11), (11, 9)], "movie_id bigint, cast_id bigint"
    )
    catalog = Catalog.of(
        spark,
        movies=ids.selectExpr("id AS movie_id", "string(id) AS movie_name"),
        cast_members=ids.selectExpr("id AS cast_id", "string(id) AS cast_name"),
        movie_cast=hot_movie_links.union(hot_actor_links)
        .union(same_id_links)
        .union(next_id_links)
        .union(identical_cast_links)
        .distinct(),
    )
    assert costar_pairs(catalog).count() == (size - 1) + (size - 2) + 1
    assert_same_rows(similar_cast_movies(catalog), [(10, 11, 4, 1.0, False)])


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_name_groups_match_brute_force_pairwise_comparison(spark, data):
    actors = data.rows("cast_members")
    names = {
        row["cast_id"]: " ".join(
            unicodedata.normalize("NFC", row["cast_name"]).lower().split()
        )
        for row in actors
    }
    groups = {actor: {actor} for actor in names}
    for a, b in combinations(names, 2):
        if is_one_edit_apart(names[a], names[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (*row.values(), min(groups[row["cast_id"]]), len(groups[row["cast_id"]]))
        for row in actors
    ]
    assert_same_rows(curation.cast_name_groups(spark, data.folder), expected)


def test_label_model_is_accurate_and_reproduces_predictions_after_reload(
    spark, supplied, location
):
    predictions = collect_rows(
        insights.suggest_commentary_labels(spark, supplied.folder, location)
    )
    stored = supplied.rows("commentaries")
    assert sorted(row["commentary_id"] for row in predictions) == sorted(
        row["commentary_id"] for row in stored if row["commentary_id"] % 5 == 0
    )
    language_accuracy = sum(
        row["suggested_language"] == row["language"] for row in predictions
    ) / len(predictions)
    type_accuracy = sum(
        row["suggested_type"] == row["commentary_type"] for row in predictions
    ) / len(predictions)
    majority_baseline = max(
        Counter(row["commentary_type"] for row in predictions).values()
    ) / len(predictions)
    assert language_accuracy >= 0.95
    assert type_accuracy >= majority_baseline + 0.1

    properties = Snapshot.open(spark, location).properties
    assert properties["label_accuracy"] == pytest.approx(
        {"language": language_accuracy, "commentary_type": type_accuracy}
    )
    texts = read_table(spark, supplied.folder, "commentaries").select(
        "commentary_id", "commentary_text"
    )
    rescored_df = LabelModel.load(properties["label_model"]).suggest(
        texts.filter("commentary_id % 5 = 0")
    )
    rescored_df = rescored_df.drop("commentary_text")
    assert_same_rows(
        rescored_df,
        [[row[column] for column in rescored_df.columns] for row in predictions],
    )


def test_identical_texts_get_identical_labels_from_training_set(spark, awkward):
    stored = {row["commentary_id"]: row for row in awkward.rows("commentaries")}
    training_rows = [row for key, row in stored.items() if key % 5]
    labels_by_text = defaultdict(set)
    for row in collect_rows(insights.suggest_commentary_labels(spark, awkward.folder)):
        assert row["suggested_language"] in {
            example["language"] for example in training_rows
        }
        assert row["suggested_type"] in {
            example["commentary_type"] for example in training_rows
        }
        text = stored[row["commentary_id"]]["commentary_text"]
        labels_by_text[text].add((row["suggested_language"], row["suggested_type"]))
    assert "" in labels_by_text
    assert all(len(labels) == 1 for labels in labels_by_text.values())


def test_label_model_learns_rare_language_despite_class_imbalance(spark):
    texts = spark.range(12_000).selectExpr(
        "id AS commentary_id",
        "'long' AS commentary_type",
        "if(id % 1000 = 0, 'Korean', 'English') AS language",
        "concat_ws(' ', transform(array(3, 7, 11), n -> language || id % n)) AS commentary_text",
    )
    model = LabelModel.train(texts.filter("commentary_id < 10000"))
    predictions_df = model.suggest(texts.filter("commentary_id >= 10000"))
    assert predictions_df.filter("language = suggested_language").count() == 2_000


def test_cast_suggestions_are_well_formed_and_beat_popularity_baseline(
    spark, data, supplied, location
):
    held_out = {link for link in get_cast_links(data) if sum(link) % 10 == 0}
    cast_by_movie, movies_by_actor = build_adjacency_sets(
        set(get_cast_links(data)) - held_out
    )
    result = insights.suggest_missing_cast(spark, data.folder, location)
    suggestions = collect_rows(result.orderBy("movie_id", "position"))

    suggestions_by_movie = {
        movie: list(rows)
        for movie, rows in groupby(suggestions, key=lambda row: row["movie_id"])
    }
    assert suggestions_by_movie.keys() == cast_by_movie.keys()
    for movie, rows in suggestions_by_movie.items():
        eligible = movies_by_actor.keys() - cast_by_movie[movie]
        assert [row["position"] for row in rows] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len({row["cast_id"] for row in rows} & eligible) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["cast_id"]))

    hits = len(held_out & {(row["movie_id"], row["cast_id"]) for row in suggestions})
    reported_recall = Snapshot.open(spark, location).properties["held_out_links_found"]
    assert reported_recall == pytest.approx(hits / len(held_out))
    if data == supplied:
        popular_actors = sorted(
            movies_by_actor, key=lambda actor: (-len(movies_by_actor[actor]), actor)
        )
        baseline_suggestions = {
            (movie, a)
            for movie in cast_by_movie
            for a in [a for a in popular_actors if a not in cast_by_movie[movie]][:10]
        }
        assert hits >= 3 * len(held_out & baseline_suggestions)


def test_themes_cluster_by_topic_not_language(spark, tmp_path):
    rng, texts = Random(3), []
    for movie in range(1, 301):
        for language in rng.sample(["Hindi", "English", "French"], 2):
            filler_words = [f"{language}{rng.randrange(30)}" for _ in range(12)]
            topic_words = [
                f"{language}x{movie % 3}x{rng.randrange(8)}" for _ in range(6)
            ]
            row = {
                "commentary_id": len(texts),
                "movie_id": movie,
                "commentary_type": "long",
            }
            texts.append(
                row
                | {
                    "language": language,
                    "commentary_text": " ".join(filler_words + topic_words),
                }
            )
    movies = [{"movie_id": movie, "movie_name": str(movie)} for movie in range(301)]
    synthetic_data = write_tables(
        tmp_path / "planted", {"movies": movies, "commentaries": texts}
    )

    movie_without_texts, *tagged = collect_rows(
        insights.movie_themes(spark, synthetic_data.folder).orderBy("movie_id")
    )
    assert movie_without_texts["theme_id"] is None
    topic_counts_by_theme = defaultdict(Counter)
    for row in tagged:
        topic_counts_by_theme[row["theme_id"]][row["movie_id"] % 3] += 1
    assert sum(
        max(counts.values()) for counts in topic_counts_by_theme.values()
    ) >= 0.98 * len(tagged)
    assert sum(
        f"x{row['movie_id'] % 3}x" in row["keywords"][0] for row in tagged
    ) >= 0.95 * len(tagged)


def test_rare_language_gets_themes_alongside_a_large_vocabulary(spark):
    large_vocab_expr = "transform(sequence(1, 200), n -> 'w' || (id * 200 + n) % 20000)"
    texts = spark.range(410).selectExpr(
        "id AS commentary_id",
        "id AS movie_id",
        "if(id < 400, 'Large', 'Small') AS language",
        f"if(id < 400, concat_ws(' ', {large_vocab_expr}), repeat('x', 70) || id) AS commentary_text",
    )
    tags, keywords = discover_themes(
        Catalog.of(spark, movies=texts, commentaries=texts), themes=2
    )
    assert tags.count() == 410
    assert keywords.filter("language = 'small' AND size(keywords) = 5").count() == 2


def test_themes_are_consistent_across_split_halves_of_movie_texts(spark, supplied):
    texts = read_table(spark, supplied.folder, "commentaries").dropDuplicates(
        ["commentary_text"]
    )
    halves = texts.withColumn("movie_id", texts.movie_id * 2 + texts.commentary_id % 2)
    movies = halves.groupBy("movie_id").count().filter("count >= 3")
    tags = discover_themes(Catalog.of(spark, movies=movies, commentaries=halves)).tags
    theme_by_half = {row["movie_id"]: row["theme_id"] for row in collect_rows(tags)}
    agreements = [
        theme_by_half[half] == theme_by_half[half ^ 1]
        for half in theme_by_half
        if half ^ 1 in theme_by_half
    ]
    assert max(Counter(theme_by_half.values()).values()) < len(theme_by_half) / 4
    assert sum(agreements) >= 0.85 * len(agreements)


def test_themes_are_deterministic(spark, awkward):
    first, second = (insights.movie_themes(spark, awkward.folder) for _ in range(2))
    assert first.count() == len(awkward.rows("movies"))
    assert_same_rows(first, second)
