"""Predict a commentary's language and type from its text using naive Bayes.

The model is a table of counts, built by aggregation and applied with a join. It includes every
label and term in the training data; labels that are just typos rank low due to their small priors.
Texts are scored in shards, and each shard receives the weights for its own tokens once, which
avoids shuffling a row for every text-label pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import terms
from reelframe.plans.joins import skew_join
from reelframe.plans.parallel import estimate_shard_count, ensure_parallelism
from reelframe.plans.staging import stage, stage_with_metrics
from reelframe.schemas import LABEL_FIELDS
from reelframe.sources.tables import literal_path

SUGGESTION_COLUMNS = {
    "language": "suggested_language",
    "commentary_type": "suggested_type",
}

# Dirichlet smoothing: pseudo-counts per distinct token, distributed by corpus frequency.
# Languages share almost no words, while types share nearly all and need more smoothing.
_SMOOTHING = {"language": 0.1, "commentary_type": 3.0}

# Added to every text, so its count is the label's row count and provides the class prior.
_BIAS_TOKEN = "any text"

# A text's tokens: its distinct terms, the bias token and log-scale length buckets.
_TOKENS_SQL = f"""array_union(terms, array('{_BIAS_TOKEN}',
    'characters ' || int(3 * log2(length(commentary_text) + 1)),
    'terms ' || int(3 * log2(size(terms) + 1))))"""

# Log odds are stored as fixed-point integers so that sums do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


def _with_terms(commentaries: DataFrame) -> DataFrame:
    return commentaries.withColumn("terms", terms("commentary_text"))


def _predict_labels(texts: pa.Table, ballots: pa.Table) -> pa.Table:
    """Return the highest-scoring label per field for each commentary in a shard.

    ``ballots`` holds the model weights for the shard's tokens. Ties go to the label that sorts last.
    """
    ids = pc.unique(texts["commentary_id"])
    tokens = texts["tokens"].combine_chunks()
    token_indices = pc.index_in(tokens.flatten(), ballots["token"].combine_chunks())
    text_indices = pc.index_in(texts["commentary_id"], ids).take(
        pc.list_parent_indices(tokens)
    )
    text_indices = (
        text_indices.filter(token_indices.is_valid()).to_numpy().astype(np.intp)
    )
    token_indices = token_indices.drop_null().to_numpy().astype(np.intp)
    known_token_counts = np.bincount(text_indices, minlength=len(ids))

    weight_lists = ballots["votes"].combine_chunks()
    flat_weights = pa.Table.from_struct_array(weight_lists.flatten())
    labels = (
        flat_weights.append_column("place", pc.list_parent_indices(weight_lists))
        .group_by(["field", "label", "cost"], use_threads=False)
        .aggregate([("place", "list"), ("weight", "list")])
        .sort_by("label")
    )
    predictions = {"commentary_id": ids}
    for field, column in SUGGESTION_COLUMNS.items():
        candidates = labels.filter(pc.equal(labels["field"], field))
        best_scores = np.full(len(ids), -np.inf)
        best_indices = np.full(len(ids), -1)
        for label_index, cost in enumerate(candidates["cost"].to_pylist()):
            weights = np.zeros(len(ballots))
            weights[candidates["place_list"][label_index].values] = candidates[
                "weight_list"
            ][label_index].values
            scores = (
                np.bincount(text_indices, weights[token_indices], len(ids))
                - cost * known_token_counts
            )
            best_indices[(scores >= best_scores) & (known_token_counts > 0)] = (
                label_index
            )
            best_scores = np.maximum(best_scores, scores)
        predictions[column] = candidates["label"].take(
            pa.array(best_indices, mask=best_indices < 0)
        )
    return pa.table(predictions)


@dataclass(frozen=True)
class LabelModel:
    """A trained naive Bayes model for both label fields that can be saved and applied to new texts.

    Attributes:
        evidence: one row per ``token``. Its ``votes`` array has an entry for each ``field`` and
            ``label`` seen with the token, holding the ``weight`` added to the label's score and
            the ``cost`` subtracted from that score for every in-vocabulary token.
    """

    evidence: DataFrame

    @classmethod
    def train(cls, commentaries: DataFrame) -> "LabelModel":
        texts = _with_terms(ensure_parallelism(commentaries, "commentary_id"))
        occurrences = texts.withColumn("token", F.expr(f"explode({_TOKENS_SQL})"))
        occurrences = occurrences.unpivot("token", list(LABEL_FIELDS), "field", "label")
        counts = stage(occurrences.groupBy("token", "field", "label").count())
        token_totals = counts.filter(f"field = '{LABEL_FIELDS[0]}'").groupBy("token")
        token_totals, corpus_metrics = stage_with_metrics(
            token_totals.agg(F.expr("sum(count) AS uses")), uses="sum(uses)"
        )
        if not corpus_metrics["rows"]:
            raise ValueError("there are no commentaries to learn from")

        smoothing_cases = (
            f"WHEN '{field}' THEN {alpha * corpus_metrics['rows']}D"
            for field, alpha in _SMOOTHING.items()
        )
        label_totals = counts.groupBy("label", "field").agg(
            F.expr("sum(count) AS size"),
            F.expr(f"CASE field {' '.join(smoothing_cases)} END AS blend"),
        )
        weight_sql = f"""ln(1 + count / (blend * uses / {corpus_metrics["uses"]}))
                     + if(token = '{_BIAS_TOKEN}', ln(count), 0)"""
        weight_struct = f"""struct(field, label, bigint({_FIXED_POINT_SCALE} * ({weight_sql})) AS weight,
                          bigint({_FIXED_POINT_SCALE} * ln(1 + size / blend)) AS cost)"""
        counts_with_totals = skew_join(counts, label_totals, ["label", "field"]).join(
            token_totals, "token"
        )
        return cls(
            stage(
                counts_with_totals.groupBy("token").agg(
                    F.expr(f"collect_list({weight_struct}) AS votes")
                )
            )
        )

    @classmethod
    def load(cls, location: str) -> "LabelModel":
        return cls(SparkSession.active().read.parquet(literal_path(location)))

    def save(self, location: str) -> None:
        self.evidence.write.parquet(location)

    def suggest(self, commentaries: DataFrame) -> DataFrame:
        """Add ``suggested_language`` and ``suggested_type``, predicted from the text alone."""
        num_shards = estimate_shard_count(commentaries)
        texts = _with_terms(commentaries.repartition(num_shards, "commentary_id"))
        shard_sql = f"pmod(hash(commentary_id), {num_shards}) AS shard"
        texts = stage(
            texts.selectExpr(shard_sql, "commentary_id", f"{_TOKENS_SQL} AS tokens")
        )
        shard_tokens = texts.selectExpr("shard", "explode(tokens) AS token").distinct()
        token_weights = skew_join(stage(shard_tokens), self.evidence, "token")
        texts, token_weights = (
            df.repartitionById(num_shards, "shard").groupBy("shard")
            for df in (texts, token_weights)
        )
        schema = commentaries.selectExpr(
            "commentary_id",
            *(f"string(NULL) AS {name}" for name in SUGGESTION_COLUMNS.values()),
        ).schema
        predictions = texts.cogroup(token_weights).applyInArrow(
            _predict_labels, schema.toNullable()
        )
        labelled = commentaries.join(predictions, "commentary_id", "left")
        return labelled.select(*commentaries.columns, *SUGGESTION_COLUMNS.values())


def compute_accuracies(suggestions: DataFrame) -> dict[str, float | None]:
    """Return, per label field, the fraction of suggestions that match the stored value."""
    accuracy_exprs = (
        f"avg(int({label} = {prediction})) AS {label}"
        for label, prediction in SUGGESTION_COLUMNS.items()
    )
    return suggestions.selectExpr(*accuracy_exprs).first().asDict()
