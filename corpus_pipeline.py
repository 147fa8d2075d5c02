"""Turn raw documents into a deduplicated, masked, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import bpe, language_id, mixing, personal_data, simhash
from reelframe.llm.columns import named
from reelframe.llm.queries import BPE_FILE, compute_default_rates, read_corpus
from reelframe.llm.vocabularies import vocabulary_path
from reelframe.plans.staging import new_staging_path, eager_shuffle_cleanup
from reelframe.sources.tables import read_parquet

ARROW_BATCH_BYTES = 8 << 20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, since each batch has several off-heap copies."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def _pack_rows(docs: DataFrame, *top_level_columns: str) -> DataFrame:
    """Select ``top_level_columns`` and a ``row`` struct of all input columns.

    Nesting the input prevents an operator's output columns from overwriting it.
    """
    return docs.select(
        F.struct(*map(named, docs.columns)).alias("row"), *top_level_columns
    )


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or are of ambiguous language; fill null ``lang``.

    The language model is trained on the documents' own labels. If there is no training data, every
    text containing a letter passes through unchanged.
    """
    _configure_arrow_batch_size(spark)
    model = language_id.train_language_model(docs)
    predictions = language_id.identify_languages(_pack_rows(docs, "text"), model)
    valid_docs = predictions.filter(
        ~F.col("ambiguous") & F.col("row.text").rlike(r"\p{L}")
    )
    language = F.coalesce(
        "row.lang", F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))
    )
    return valid_docs.select(
        F.col("row").withField("lang", language).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster. Texts with no words form one cluster."""
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    masked = personal_data.mask_pii(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so every source, including null, matches its weight."""
    rates = compute_default_rates(mixing.with_sizes(docs))
    sampling_plan = mixing.plan_copies(_pack_rows(docs, "doc_id", "source"), rates)
    return mixing.explode_copies(sampling_plan).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens.

    Other columns and duplicate documents are preserved. Null text has no tokens and decodes to an
    empty string.
    """
    _configure_arrow_batch_size(spark)
    encoded = bpe.encode(
        docs, bpe.ByteLevelBpe.read(vocabulary_path(BPE_FILE)), round_trip=True
    )
    derived_columns = {"n_tokens": F.size("ids").cast("long"), "text": F.col("decoded")}
    return encoded.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result under ``output_dir``.

    ``output_dir`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_staging_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with eager_shuffle_cleanup(spark):
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{stage_name}")
        docs = read_parquet(spark, [f"{output_dir}/{stage_name}"], result.schema)
    return docs
