"""Jobs that run each corpus operator on the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.bpe import encode_and_decode, read_vocabulary
from lotbook.llm.copies import find_exact_duplicates
from lotbook.llm.jaccard import jaccard_join
from lotbook.llm.language import fit_language_id_model, identify_languages
from lotbook.llm.licenses import scan_licenses
from lotbook.llm.mixing import assign_cyclic_weights, plan_mix
from lotbook.llm.ngram_model import fit_ngram_model, score_texts
from lotbook.llm.pseudonyms import pseudonymize
from lotbook.llm.repetition import evaluate_repetition
from lotbook.llm.sharding import assign_shards
from lotbook.llm.unigram_model import count_tokens, score_unigrams
from lotbook.sources.tables import table_path

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 8

# Spark config key for the pseudonymization secret. The default is public, so it is only suitable for demos.
PSEUDONYM_KEY_CONF = "spark.lotbook.pseudonym.secret"
DEMO_KEY = "public trial key"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents (``held_out``) is excluded from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(0, 5).alias("held_out")
    )
    model = fit_language_id_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the Bloom filter bigram model and exact unigram counts.

    One seventh of the documents (``held_out``) is excluded from training for both models.
    """
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, 7))
    train_docs = docs.filter(~F.col("held_out"))
    token_counts = count_tokens(train_docs)
    scored = score_unigrams(
        score_texts(docs, fit_ngram_model(train_docs)), token_counts
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles)."""
    clusters = jaccard_join(_read_texts(spark, data_dir)).classes()
    return clusters.select("doc_id", "class_id", "n_links", "class_size", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words ``taken`` from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_documents(spark, data_dir)
    repeats = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).repeats()
    n_sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return repeats.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "repeats", "source"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids (32-bit little-endian) and decoded text."""
    tokenized = encode_and_decode(
        _read_texts(spark, data_dir), read_vocabulary(ranks_file), packed=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return tokenized.select("doc_id", "n_tokens", *digests)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of similar byte size, co-locating identical texts.

    A document's ``size`` is its UTF-8 byte length plus one separator; null text has length zero. Shards are
    balanced by size rather than assigned by key, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_sizes = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    assignments = assign_shards(
        doc_sizes, F.col("digest"), F.col("size"), n_shards=N_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the default rules."""
    metrics = evaluate_repetition(_read_texts(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        metrics.colRegex("`.*coverage.*`"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured in ``PSEUDONYM_KEY_CONF``."""
    pseudonymized = pseudonymize(
        _read_texts(spark, data_dir), spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text after whitespace normalization."""
    return find_exact_duplicates(_read_texts(spark, data_dir)).drop("doc_key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document, with their positions and template coverage."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "license", "coverage", "matches"
    )
