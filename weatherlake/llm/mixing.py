"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Each source's target word count is first filled with full copies of the source. The remainder is
sampled without replacement up to a fixed word budget. Each document gets an inclusion probability
and a uniform random draw; those with the smallest ratio of draw odds to inclusion odds are
selected (Rosén, "On sampling with probability proportional to size", 1997).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log1p,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from weatherlake.llm.texts import WORD_PATTERN, text_or_empty
from weatherlake.operators.ranking import global_rank
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize_table

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Word counts are aggregated into this many rank buckets per source. Only the bucket containing the cutoff is sorted.
NUM_RANK_BUCKETS = 1 << 12

# Broadcast threshold for the sources table. Each row is estimated as its name's bytes plus SOURCE_ROW_BYTES.
BROADCAST_BYTES = 32 << 20
SOURCE_ROW_BYTES = 100


def favour_longer(size: Column) -> Column:
    """Give longer documents slightly higher importance, so very short ones are the most likely to be dropped."""
    return log1p(size)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The budget is ``total_share`` times the total word count, split by the weights that ``weigh`` assigns.
    Each target is capped at ``max_copies`` times the source's size, and any excess is redistributed to
    the other sources. Within a source, inclusion probabilities are proportional to ``importance(size)``,
    which must be positive for any positive document size.
    """

    weigh: WeightFunction
    total_share: float = 1.0
    max_copies: int = 2
    importance: Callable[[Column], Column] = favour_longer
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = when(lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = global_rank(sources, [col("source").isNull(), "source"], "rank")
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return add_weights


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` per document.

    Sizes are word counts, and ``taken`` is ``copies`` times ``size``. A source's total ``taken`` is
    within half a document of its ``target``. Random draws are hashes of the seed, id and text, so
    results are deterministic regardless of partitioning.

    Null text has zero words, and a source with no words gets no copies. A null source is treated
    like any other. Rows with the same source, id and text, including null ids, are sampled together
    as one larger document. Other columns are ignored, and empty input returns no rows.
    """
    draws = materialize_table(docs.select("doc_id", *_sampling_columns(config)))
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = _with_copy_counts(draws, draws, config)
    return mixed.select(
        "doc_id", "key.source", "size", "source_size", "target", "copies", sampled_words
    )


def sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row unchanged, repeated by the number of copies that ``mix_sources`` assigns it."""
    docs_with_draws = docs.select(
        struct("*").alias("document"), *_sampling_columns(config)
    )
    mixed = _with_copy_counts(
        docs_with_draws, materialize_table(docs_with_draws.drop("document")), config
    )
    return mixed.select(
        "document", explode(array_repeat(lit(0), col("copies")))
    ).select("document.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return a null-safe source join key, the word count, and a uniform draw strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", text_or_empty()), 12)
    return [
        struct(col("source").cast("string").alias("source")).alias("key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        ((bits + 0.5) / float(1 << 52)).alias("draw"),
    ]


def _with_copy_counts(
    docs: DataFrame, draws: DataFrame, config: MixConfig
) -> DataFrame:
    """Build a sampling plan from ``draws`` and apply it to ``docs``. Both must contain the same documents."""
    importance = config.importance(col("size"))
    # Sum as decimal so the result does not depend on row order.
    weighted_size = F.sum((importance * col("size")).cast("decimal(38, 6)")).cast(
        "double"
    )
    totals = draws.groupBy(col("key.source").alias("source")).agg(
        F.sum("size").alias("source_size"), weighted_size.alias("weighted_size")
    )
    sources = materialize_table(config.weigh(totals))
    row_bytes = coalesce(octet_length("source"), lit(0)) + SOURCE_ROW_BYTES
    total_words, table_bytes = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum(row_bytes)).first()
    )

    def join_on_source(documents: DataFrame, per_source: DataFrame) -> DataFrame:
        if table_bytes <= BROADCAST_BYTES:
            return documents.join(broadcast(per_source), "key", "left")
        return salted_join(documents, per_source, ["key"], "left")

    target = _allocate_budget(
        sources, config.total_share * total_words, config.max_copies
    )
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    quotas = sources.select(
        struct("source").alias("key"),
        "source_size",
        "weighted_size",
        target.alias("target"),
        full_copies.alias("certain"),
        (target - full_copies * col("source_size")).alias("sample_size"),
    )

    inclusion_prob = least(
        lit(1.0),
        zeroifnull(try_divide(col("sample_size") * importance, "weighted_size")),
    )
    rank = _pareto_rank(col("draw"), inclusion_prob)
    ranked = join_on_source(draws, quotas).select(
        "key", "size", "sample_size", rank.alias("rank")
    )
    plan = materialize_table(
        quotas.join(_compute_rank_cutoffs(ranked, join_on_source), "key", "left")
    )
    is_sampled = coalesce((inclusion_prob > 0) & (rank < col("cutoff")), lit(False))
    return join_on_source(docs, plan).withColumn(
        "copies", (col("certain") + is_sampled.cast("int")).cast("int")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate ``budget`` by weight, redistributing the excess from capped sources until none exceeds its cap."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return least(cap, words_per_weight * weight)
        words_per_weight = next_words_per_weight


def _pareto_rank(draw: Column, inclusion_prob: Column) -> Column:
    """Return Q / (1 + Q), where Q is the odds ratio of ``draw`` to ``inclusion_prob``. It sorts like Q but lies in [0, 1]."""
    numerator = draw * (1 - inclusion_prob)
    denominator = (1 - draw) * inclusion_prob
    return numerator / (numerator + denominator)


def _compute_rank_cutoffs(
    ranked: DataFrame, join_on_source: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Find the rank ``cutoff`` per source that brings the word count below it closest to ``sample_size``."""
    ranked = ranked.filter(col("sample_size") > 0).withColumn(
        "range", floor(col("rank") * NUM_RANK_BUCKETS)
    )
    word_count = col("words")

    def sum_preceding_words(order_by: str) -> Column:
        return (
            F.sum(word_count).over(Window.partitionBy("key").orderBy(order_by))
            - word_count
        )

    bucket_totals = ranked.groupBy("key", "sample_size", "range").agg(
        F.sum("size").alias("words")
    )
    cutoff_buckets = (
        bucket_totals.withColumn(
            "missing", col("sample_size") - sum_preceding_words("range")
        )
        .filter((col("missing") > 0) & (col("missing") <= word_count))
        .select("key", col("range").alias("last_range"), "missing")
    )
    cutoff_bucket_docs = join_on_source(ranked, cutoff_buckets).filter(
        col("range") == col("last_range")
    )
    rank_totals = cutoff_bucket_docs.groupBy("key", "range", "missing", "rank").agg(
        F.sum("size").alias("words")
    )
    is_excluded = sum_preceding_words("rank") + word_count / 2 > col("missing")
    bound = when(is_excluded, col("rank")).otherwise(
        (col("range") + 1) / NUM_RANK_BUCKETS
    )
    return (
        rank_totals.withColumn("bound", bound)
        .groupBy("key")
        .agg(F.min("bound").alias("cutoff"))
    )
