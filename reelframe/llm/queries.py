"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and processes the full ``documents``, ``embeddings`` or
``pages`` table. Large outputs, such as token ids, are reported as digests so that two runs can be
compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import (
    bpe,
    fertility,
    language_id,
    licences,
    mixing,
    neighbours,
    personal_data,
    quality_classifier,
    simhash,
    url_filter,
)
from reelframe.llm.vocabularies import Vocabulary, vocabulary_path
from reelframe.plans.parallel import estimate_size_bytes
from reelframe.plans.staging import stage
from reelframe.sources.tables import literal_path, get_table_path

BPE_FILE = "byte_bpe_50k.json"
FERTILITY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

QUERY_ID_MODULUS = 100
FOLDS, HELD_OUT_FOLD = 4, 2

WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

# Spark creates an input split for every core once the input has this many bytes per core.
_SPLIT_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full table, repartitioning it to use every core if it is only a few small files."""
    df = spark.read.parquet(literal_path(get_table_path(data_dir, table)))
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_size_bytes(df) < num_cores * _SPLIT_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, df.columns[0]) if needs_repartition else df


def compute_default_rates(sized_docs: DataFrame) -> DataFrame:
    """Compute the default sampling rate for each source.

    Source weights cycle through 3, 1, 2. The target is 150% of the corpus, with at most two repeats.
    """
    weighted_sources = mixing.with_cycled_weights(
        mixing.compute_source_sizes(sized_docs), WEIGHT_CYCLE
    )
    return mixing.compute_sampling_rates(weighted_sources, MIX_SHARE, MAX_REPEATS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the ``certain`` ones."""
    certain_kinds = [
        recognizer.kind
        for recognizer in personal_data.RECOGNIZERS
        if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return personal_data.find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, excluding self, of vectors whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its filter decision and the token metrics behind it."""
    vocabularies = [Vocabulary.read(vocabulary_path(name)) for name in FERTILITY_FILES]
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    return fertility.evaluate_quality(docs, vocabularies).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reasons",
        "script",
        *fertility.TOLERANCES,
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the standard licences it matches or declares."""
    return licences.scan_licences(
        read_corpus(spark, data_dir), licences.load_standard_licences(spark)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = bpe.ByteLevelBpe.read(vocabulary_path(BPE_FILE))
    return bpe.encode(read_corpus(spark, data_dir), model, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through an alias."""
    pages = read_corpus(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, url_filter.create_rule_table(spark, URL_RULES))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix under ``compute_default_rates``."""
    sized_docs = stage(
        mixing.with_sizes(read_corpus(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    return mixing.plan_copies(sized_docs, compute_default_rates(sized_docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on weak labels and return each document's score and ``kept`` flag."""
    docs = read_corpus(spark, data_dir)
    model = quality_classifier.train_quality_model(docs)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", "score", "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "ambiguous"
    )
