"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at a maximum number of
epochs. Any shortfall from capped sources is redistributed to the others. All documents in a source are
repeated once per full epoch of its target. The remainder is sampled in seeded hash order, up to the cutoff
that comes closest to the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.llm.rows import broadcast_if_small, doc_id, doc_key, unique_column_name
from lotbook.llm.words import WORD_PATTERN
from lotbook.operators.keyed import lookup_join
from lotbook.operators.running import numbered
from lotbook.sources.scratch import materialize


def _source_key() -> Column:
    """Return a fixed-width join key for ``source``. A null source gets an empty, non-null key."""
    return F.coalesce(
        F.unhex(F.sha2(F.col("source").cast("string"), 256)), F.lit(b"")
    ).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_key())


def _repeat_count(sampling_hash: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + F.when(sampling_hash <= cutoff, 1).otherwise(0)


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: each document's size and sampling hash, and each source's target, full epochs and cutoff."""

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def repeats(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``repeats``."""
        repeats = _repeat_count(F.col("draw"), F.col("epochs"), F.col("cut")).alias(
            "repeats"
        )
        joined = lookup_join(self.sizes, self.sources, ["source_key"])
        return joined.select(
            "doc_id", "source", "size", "source_size", "target", repeats
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each document, unchanged, repeated as many times as the plan specifies."""
        key_col, rule_col, copy_col = (
            unique_column_name(docs, name) for name in ("_source", "_rule", "_copy")
        )
        rules = self.sources.select("source_key", F.struct("epochs", "cut")).toDF(
            key_col, rule_col
        )
        repeats = _repeat_count(
            _sampling_hash(self.seed), F.col(rule_col)["epochs"], F.col(rule_col)["cut"]
        )
        joined = lookup_join(docs.withColumn(key_col, _source_key()), rules, [key_col])
        return joined.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), repeats))
        ).drop(key_col, rule_col, copy_col)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    weight_index = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weight = F.lit([float(w) for w in weights])[weight_index]
    return numbered(sources, [F.asc_nulls_last("source")], "place").select(
        "source", weight.alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that fill the budget, with each source limited to its ``cap``.

    Each iteration clamps the sources that have reached their cap and redistributes the remaining budget
    to the others. The value increases monotonically and converges once no more sources reach their cap.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        totals = sources.agg(
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        capped_words, uncapped_weight = totals.first()
        next_estimate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_cutoffs(
    sizes: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    """Find each source's inclusive hash cutoff, so that the sampled word count is closest to its ``remainder``.

    A source with n rows is split into about sqrt(n) strata by hash range. One window over the stratum totals
    finds the stratum containing the cutoff, and a second runs within it, so neither processes an entire source.
    """
    stratum = F.floor(F.col("draw") / 2.0**64 * F.sqrt("n_rows"))
    stratified = lookup_join(sizes, sources, ["source_key"]).withColumn(
        "stratum", stratum
    )

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_col)
        ) - F.col("size")

    strata = stratified.groupBy("source_key", "stratum", "remainder").agg(
        F.sum("size").alias("size")
    )
    strata = strata.withColumn(
        "due", F.col("remainder") - sum_preceding_sizes("stratum")
    )
    cutoff_strata = strata.filter(
        (F.col("due") > 0) & (F.col("due") <= F.col("size"))
    ).select("source_key", "stratum", "due")
    candidates = lookup_join(
        stratified,
        broadcast_if_small(cutoff_strata, n_sources),
        ["source_key", "stratum"],
    )
    sizes_by_hash = candidates.groupBy("source_key", "draw", "due").agg(
        F.sum("size").alias("size")
    )
    sizes_by_hash = sizes_by_hash.withColumn(
        "taken", sum_preceding_sizes("draw") + F.col("size") / 2 <= F.col("due")
    )
    cutoff = F.coalesce(
        F.max(F.when(F.col("taken"), F.col("draw"))),
        F.try_subtract(F.min("draw"), F.lit(1)),
    )
    return sizes_by_hash.groupBy("source_key").agg(cutoff.alias("cut"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words (default: the word count of ``docs``) using ``weights`` (source, weight).

    Each source is within half a document of its target, and no document appears more than ``max_epochs``
    times. If the sources together cannot fill the budget, each contributes its cap. The plan depends on
    the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. A source with no positive weight or no words contributes nothing;
    duplicate weight entries for a source are summed. A null text has zero words. Rows with the same id and
    text share a sampling hash, so they count as one document. Only ``doc_id``, ``text`` and ``source`` are
    read. Empty input produces an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = materialize(
        docs.select(
            doc_id(),
            "source",
            _source_key(),
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    sources = totals.join(
        weights.groupBy(_source_key()).agg(weight), "source_key", "left"
    )
    sources = materialize(
        sources.withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * max_epochs,
            }
        )
    )
    n_sources, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()

    words_per_weight = _solve_words_per_weight(
        sources, (total_words or 0) if budget is None else budget
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * words_per_weight)
    epochs = F.floor(target / F.greatest("source_size", F.lit(1))).cast("int")
    remainder = target - epochs * F.col("source_size")
    sources = sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )
    cutoffs = _compute_sampling_cutoffs(
        sizes, broadcast_if_small(sources, n_sources), n_sources
    )
    source_plans = sources.join(cutoffs, "source_key", "left").select(
        "source_key", "source_size", "target", "epochs", "cut"
    )
    return MixPlan(
        sizes, broadcast_if_small(materialize(source_plans), n_sources), seed
    )
