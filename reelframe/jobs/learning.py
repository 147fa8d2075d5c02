"""Train the catalog's models, evaluate them on holdout data, and store their predictions.

Each job commits its tables at ``location``, with its evaluation metrics as commit properties.
"""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.operators.cast_suggestions import compute_holdout_recall, suggest_cast
from reelframe.operators.credit_graph import get_valid_links
from reelframe.operators.label_suggestions import (
    SUGGESTION_COLUMNS,
    LabelModel,
    compute_accuracies,
)
from reelframe.operators.themes import NUM_THEMES, discover_themes
from reelframe.plans.parallel import run_concurrently
from reelframe.plans.staging import freeze, scratch_scope
from reelframe.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

LABEL_SUGGESTIONS = "label_suggestions"
CAST_SUGGESTIONS = "cast_suggestions"
THEME_TAGS = "theme_tags"
THEME_KEYWORDS = "theme_keywords"

# SQL predicates that select the rows held out from training for evaluation.
HOLDOUT_COMMENTARIES_FILTER = "commentary_id % 5 = 0"
HOLDOUT_LINKS_FILTER = "(movie_id % 10 + cast_id % 10) % 10 = 0"


def run_label_training(commentaries: DataFrame, location: str) -> Snapshot:
    """Train a language and type classifier and store its path in the ``label_model`` property."""
    spark = commentaries.sparkSession
    snapshot = Snapshot.open(spark, location)
    texts = commentaries.select(
        "commentary_id", "language", "commentary_type", "commentary_text"
    )
    train_df = texts.filter(f"NOT {HOLDOUT_COMMENTARIES_FILTER}")
    if train_df.isEmpty():
        null_columns = dict.fromkeys(
            SUGGESTION_COLUMNS.values(), F.expr("string(NULL)")
        )
        null_suggestions = texts.drop("commentary_text").withColumns(null_columns)
        return snapshot.replace_tables({LABEL_SUGGESTIONS: null_suggestions})
    model = LabelModel.train(train_df)
    model_path = f"{snapshot.location}/models/labels-{uuid.uuid4().hex}"
    holdout_predictions = model.suggest(texts.filter(HOLDOUT_COMMENTARIES_FILTER)).drop(
        "commentary_text"
    )
    suggestions, _ = run_concurrently(
        spark, lambda: freeze(holdout_predictions), lambda: model.save(model_path)
    )
    accuracy = compute_accuracies(suggestions)
    log.info("held-out label accuracy: %s", accuracy)
    return snapshot.replace_tables(
        {LABEL_SUGGESTIONS: suggestions},
        label_model=model_path,
        label_accuracy=accuracy,
    )


def run_cast_suggestions(catalog: Catalog, location: str) -> Snapshot:
    """Suggest actors for every movie and store the holdout recall in ``held_out_links_found``."""
    links = freeze(get_valid_links(catalog).distinct())
    suggestions = freeze(suggest_cast(links.filter(f"NOT {HOLDOUT_LINKS_FILTER}")))
    recall = compute_holdout_recall(suggestions, links.filter(HOLDOUT_LINKS_FILTER))
    log.info("share of held-out links found: %s", recall)
    return Snapshot.open(catalog.spark, location).replace_tables(
        {CAST_SUGGESTIONS: suggestions}, held_out_links_found=recall
    )


def run_theme_discovery(
    catalog: Catalog, location: str, num_themes: int = NUM_THEMES
) -> Snapshot:
    """Discover themes, and store each movie's tag and each theme's keywords per language."""
    snapshot = Snapshot.open(catalog.spark, location)
    with scratch_scope():
        tags, keywords = discover_themes(catalog, num_themes)
        return snapshot.replace_tables({THEME_TAGS: tags, THEME_KEYWORDS: keywords})
