"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return rows of ``docs`` unmodified, including any extra columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.bpe import encode_and_decode, read_vocabulary
from lotbook.llm.copies import drop_exact_duplicates
from lotbook.llm.jaccard import drop_near_duplicates
from lotbook.llm.jobs import SOURCE_WEIGHTS, read_documents
from lotbook.llm.language import drop_ambiguous_languages, fit_language_id_model
from lotbook.llm.mixing import assign_cyclic_weights, plan_mix
from lotbook.sources.files import write_new
from lotbook.sources.scratch import new_scratch_path, temporary_steps


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop texts that are null, ambiguous or have no letters.

    ``lang`` may be null. If no row is labelled, every text containing a letter is kept.
    """
    return drop_ambiguous_languages(docs, fit_language_id_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id.

    Duplicate rows are also collapsed. Null texts are treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of five-word shingles and keep each cluster's smallest-id row.

    Texts without words form one cluster, as do duplicate rows. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row up to three times with its original id.

    A null source sorts last, a null text has zero words, and duplicate rows are sampled equally often.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the id, language, source and token ``ids`` of every row, including duplicates.

    A null text has no tokens. ``lossless`` is true if decoding the ids reproduces the text.
    """
    decoded_df = encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), read_vocabulary()
    )
    is_lossless = F.col("decoded") == F.coalesce(
        F.col("text").cast("binary"), F.lit(b"")
    )
    return decoded_df.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the checkpoint directory, then its intermediate tables are deleted.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = write_new(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
