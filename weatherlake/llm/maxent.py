"""A hashed maximum-entropy language model for scoring how typical each document is of a corpus.

The model uses a hierarchical softmax with 16 children per class, so each token needs a few small
softmaxes instead of one over the full vocabulary. A child's logit is its unigram bias plus one
weight per n-gram or skip-gram feature of the context. Each (feature, class) pair is hashed to a
row of a single weight table.

The most frequent words get their own leaves. All other words share one leaf and are weighted within
it by their counts. The counts table grows with the corpus, so it is joined and never collected in full.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from weatherlake.llm.texts import (
    lengths_to_offsets,
    apply_text_udf,
    segment_positions,
    iter_text_slices,
    prepare_udf_text,
)
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize_table

# Sixteen float32 weights fill one cache line.
CLASS_SIZE = 16

# Lookback distances of each feature's context words: bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

# Special symbol ids. Frequent word ids begin at FIRST_WORD; START only appears as context.
END, RARE, FIRST_WORD, START = 0, 1, 2, -1

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Small enough that exp(MAX_LOGIT) does not overflow float32.
MAX_LOGIT = 60.0

TOKEN_BATCH_SIZE = 1 << 14
TOKENS_PER_GRADIENT = 3_000_000
GRADIENT_BLOCKS = 256

PARTIAL_SCORES_SCHEMA = "n_tokens bigint, frequent_base double, symbol_score double, rare_words array<string>"


@dataclass(frozen=True)
class ClassSoftmax:
    """The hierarchical softmax broadcast to tasks. Its size is bounded by the settings, not the corpus.

    Nodes are numbered with symbols first, then classes; the last class is the root. ``seat`` encodes
    each node's position as its parent class times ``CLASS_SIZE`` plus its index within that class.
    """

    words: pa.Array
    log10_mass: np.ndarray
    seat: np.ndarray
    bias: np.ndarray
    features: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated symbol ids, the symbol count per text, and the rare words per text."""
        words, text_indices = _split_words(texts)
        vocab_indices = pc.index_in(words, value_set=self.words.cast(words.type))
        lengths = np.bincount(text_indices, minlength=len(texts)) + 1
        symbols = np.full(lengths.sum(), END)
        symbols[np.arange(len(text_indices)) + text_indices] = (
            vocab_indices.fill_null(RARE - FIRST_WORD).to_numpy() + FIRST_WORD
        )
        is_rare = vocab_indices.is_null()
        rare_counts = np.bincount(
            text_indices[is_rare.to_numpy(zero_copy_only=False)], minlength=len(texts)
        )
        return (
            symbols,
            lengths,
            pa.ListArray.from_arrays(
                lengths_to_offsets(rare_counts), words.filter(is_rare)
            ),
        )

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding symbols in its text."""
        log_probs = np.zeros(len(symbols))
        for positions, _, targets, exp_logits, normalizer in self._choices(
            symbols, lengths
        ):
            log_probs[positions] += np.log10(
                exp_logits.ravel()[targets].astype(np.float64) / normalizer
            )
        return log_probs

    def add_gradient(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        gradient: np.ndarray,
        hit_counts: np.ndarray,
    ) -> None:
        """Accumulate the log-likelihood ``gradient`` and each weight row's ``hit_counts`` in place."""
        # View the gradient as complex numbers to update two weights at a time.
        pairs = gradient.view(np.complex64).ravel()
        pairs_per_row = CLASS_SIZE // 2
        columns = np.tile(np.arange(pairs_per_row), TOKEN_BATCH_SIZE)
        for _, rows, targets, exp_logits, normalizer in self._choices(symbols, lengths):
            exp_logits /= -normalizer[:, None]
            exp_logits.ravel()[targets] += 1
            updates = exp_logits.view(np.complex64).ravel()
            for feature_rows in rows:
                np.add.at(
                    pairs,
                    np.repeat(feature_rows * pairs_per_row, pairs_per_row)
                    + columns[: len(updates)],
                    updates,
                )
            np.add.at(hit_counts, rows.ravel(), 1)

    def _choices(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of softmax terms along the path from each symbol to the root class.

        Each batch contains the token positions, their weight rows per feature, the flat indices of
        the targets in the exponentiated logits, the exponentiated logits, and their sum per token.
        """
        contexts = self._context_hashes(symbols, lengths)
        hash_shift = np.uint64(65 - len(self.weights).bit_length())
        for start in range(0, len(symbols), TOKEN_BATCH_SIZE):
            positions = np.arange(start, min(start + TOKEN_BATCH_SIZE, len(symbols)))
            nodes = symbols[positions]
            while len(positions):
                classes, child_indices = np.divmod(self.seat[nodes], CLASS_SIZE)
                hashes = (
                    contexts.take(positions, axis=1) + classes.astype(np.uint64)
                ) * HASH_MULTIPLIER
                rows = (hashes >> hash_shift).view(np.int64)
                logits = self.bias.take(classes, axis=0)
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, axis=0)
                exp_logits = np.exp(logits, out=logits)
                targets = np.arange(len(positions)) * CLASS_SIZE + child_indices
                yield positions, rows, targets, exp_logits, np.einsum(
                    "ij->i", exp_logits
                )
                has_parent = classes < len(self.bias) - 1
                positions = positions[has_parent]
                nodes = classes[has_parent] + len(self.log10_mass)

    def _context_hashes(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        positions = segment_positions(lengths)
        hashes = np.empty((len(self.features), len(symbols)), dtype=np.uint64)
        for feature_id, (feature_hashes, distances) in enumerate(
            zip(hashes, self.features)
        ):
            feature_hashes[:] = (feature_id + 1) << 40
            for distance in distances:
                feature_hashes += np.where(
                    positions < distance, START, np.roll(symbols, distance)
                ).view(np.uint64)
                feature_hashes *= HASH_MULTIPLIER
                feature_hashes ^= feature_hashes >> np.uint64(29)
        return hashes


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has each training ``word`` and its ``count``; ``tokens`` includes end-of-text tokens."""

    softmax: ClassSoftmax
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    *,
    features: Sequence[Sequence[int]] = FEATURES,
    frequent_words: int = 1 << 18,
    hash_bits: int = 18,
    steps: int = 4,
    learning_rate: float = 3.0,
    damping: float = 16.0,
) -> LanguageModel:
    """Train on every token in ``docs``: the ASCII-lowercased words plus one end-of-text token per document.

    Training starts from a unigram model with add-one smoothing. Documents are split into ``steps``
    mini-batches by id hash. For each batch, tasks compute partial gradients that are summed in a shuffle.
    Each weight row is then updated by ``learning_rate * gradient / (cumulative hit count + damping)``.
    The weight table has ``2 ** hash_bits`` rows of 64 bytes.

    Null text is treated as empty, and rows are not deduplicated. Empty input produces a model
    in which every word is unknown and as likely as the end-of-text token.
    """
    if 1 << hash_bits < GRADIENT_BLOCKS:
        raise ValueError(f"the weight table needs at least {GRADIENT_BLOCKS} rows")
    spark = docs.sparkSession
    texts = docs.select("doc_id", prepare_udf_text(spark).alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = materialize_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, num_distinct_words = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    num_docs = docs.count()

    vocab = _get_most_frequent_words(counts, frequent_words)
    word_mass = vocab["count"].to_numpy() + 1
    mass = np.concatenate(
        [
            [num_docs + 1, num_words + num_distinct_words + 1 - word_mass.sum()],
            word_mass,
        ]
    )
    softmax = ClassSoftmax(
        vocab["word"].combine_chunks(),
        np.log10(mass),
        *_build_huffman_classes(mass),
        features=tuple(map(tuple, features)),
        weights=np.zeros((1 << hash_bits, CLASS_SIZE), dtype=np.float32),
    )

    # Each task shuffles a full gradient table, so use only enough tasks to keep the cluster busy.
    desired_tasks = math.ceil(
        (num_words + num_docs + 1) / max(steps, 1) / TOKENS_PER_GRADIENT
    )
    num_tasks = min(desired_tasks, 4 * spark.sparkContext.defaultParallelism)
    weights = softmax.weights
    max_weight = MAX_LOGIT / len(features)
    hit_counts = 0
    for step in range(steps):
        batch = (
            texts.filter(pmod(xxhash64("doc_id"), steps) == step)
            .select("text")
            .coalesce(num_tasks)
        )
        gradient, batch_hit_counts = np.hsplit(
            _compute_gradient(batch, softmax), [CLASS_SIZE]
        )
        hit_counts += batch_hit_counts
        weights += gradient * (learning_rate / (hit_counts + damping))
        weights.clip(-max_weight, max_weight, out=weights)
    return LanguageModel(
        softmax, counts, num_words + num_docs, num_distinct_words + (num_docs > 0)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    Both scores are log10 probabilities of the full text, including its end-of-text token: ``score``
    under the trained model and ``base_score`` under the add-one unigram model. Words unseen in training
    all map to one unknown token. Null text is treated as empty and has only the end-of-text token. Rows
    with null or duplicate ids are scored independently. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    softmax_broadcast = _broadcast_softmax(docs, model.softmax)

    def compute_partial_scores(text_slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        softmax = ClassSoftmax(**softmax_broadcast.value)
        for texts in text_slices:
            symbols, lengths, rare_words = softmax.encode(texts)
            starts = lengths_to_offsets(lengths)[:-1]
            frequent_base = np.add.reduceat(
                np.where(symbols == RARE, 0, softmax.log10_mass[symbols]), starts
            )
            symbol_score = np.add.reduceat(
                softmax.log10_probabilities(symbols, lengths), starts
            )
            yield pa.StructArray.from_arrays(
                [lengths, frequent_base, symbol_score, rare_words],
                ["n_tokens", "frequent_base", "symbol_score", "rare_words"],
            )

    scored = docs.select(
        "doc_id",
        apply_text_udf(
            compute_partial_scores, prepare_udf_text(spark), PARTIAL_SCORES_SCHEMA
        ).alias("partial"),
    )
    scored = materialize_table(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "partial.*")
    )
    rare_word_stats = (
        salted_join(
            scored.select("row", explode("rare_words").alias("word")),
            model.counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            count("*").alias("known_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_base"),
        )
    )
    n_tokens = col("n_tokens")
    n_rare = col("n_rare")
    rare_base = coalesce("rare_base", lit(0.0))
    n_known = (
        n_tokens - n_rare + coalesce("known_rare", lit(0))
        if model.tokens
        else lit(0).cast("bigint")
    )
    log10_total_mass = math.log10(model.tokens + model.distinct_tokens + 1)
    totals = (
        scored.withColumn("n_rare", size("rare_words"))
        .drop("rare_words")
        .join(rare_word_stats, "row", "left")
    )
    return totals.select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (col("frequent_base") + rare_base - n_tokens * log10_total_mass).alias(
            "base_score"
        ),
        (
            col("symbol_score")
            + rare_base
            - n_rare * float(model.softmax.log10_mass[RARE])
        ).alias("score"),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the index of the text each came from."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            yield pa.record_batch(
                pc.value_counts(_split_words(texts)[0]).flatten(),
                names=["word", "count"],
            )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count. Tied words are all included or all excluded.

    The minimum count comes from a histogram with fewer than sqrt(2 * number of tokens) rows.
    This avoids having every task send its own top ``limit`` words to be merged.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    included_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    is_frequent = (
        col("count") >= int(included_counts[-1]) if len(included_counts) else lit(False)
    )
    return (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _build_huffman_classes(mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return Huffman tree node slots and biases. Frequent symbols get short paths; the biases alone reproduce ``mass``."""
    class_count = math.ceil((len(mass) - 1) / (CLASS_SIZE - 1))
    node_slots = np.zeros(len(mass) + class_count, dtype=np.int32)
    bias = np.full((class_count, CLASS_SIZE), -np.inf, dtype=np.float32)
    heap = sorted(zip(mass.tolist(), range(len(mass))))
    num_children = len(mass) - (class_count - 1) * (CLASS_SIZE - 1)
    for class_id in range(class_count):
        masses, nodes = zip(*(heapq.heappop(heap) for _ in range(num_children)))
        node_slots[list(nodes)] = range(
            class_id * CLASS_SIZE, class_id * CLASS_SIZE + num_children
        )
        bias[class_id, :num_children] = np.log(np.divide(masses, sum(masses)))
        heapq.heappush(heap, (sum(masses), len(mass) + class_id))
        num_children = CLASS_SIZE
    return node_slots, bias


def _broadcast_softmax(df: DataFrame, softmax: ClassSoftmax) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(softmax))


def _compute_gradient(texts: DataFrame, softmax: ClassSoftmax) -> np.ndarray:
    """Return the gradient over all ``texts``, with each row's hit count in the last column.

    Executors sum the partial gradients by block, so the driver collects only one table.
    """
    softmax_broadcast = _broadcast_softmax(texts, softmax)
    shape = (len(softmax.weights), CLASS_SIZE + 1)

    def serialize_block(block_id: int, block: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [block_id], "sums": [block.astype(np.float32).tobytes()]}
        )

    def deserialize_blocks(
        rows: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for block_id, block in zip(rows["block"].to_pylist(), rows["sums"]):
            yield block_id, np.frombuffer(block.as_buffer(), np.float32)

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_softmax = ClassSoftmax(**softmax_broadcast.value)
        sums = np.zeros(shape)
        # float32 is faster but would lose small terms over a long task, so use it only within each slice.
        slice_gradient = np.zeros_like(local_softmax.weights)
        hit_counts = np.zeros(len(sums), dtype=np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                local_softmax.add_gradient(
                    *local_softmax.encode(text_slice)[:2], slice_gradient, hit_counts
                )
                sums[:, :-1] += slice_gradient
                slice_gradient.fill(0)
        sums[:, -1] = hit_counts
        yield from (
            serialize_block(*item)
            for item in enumerate(np.vsplit(sums, GRADIENT_BLOCKS))
            if item[1].any()
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block_id, block in deserialize_blocks(batch):
                totals[block_id] = totals.get(block_id, 0) + block.astype(np.float64)
        yield from (serialize_block(*item) for item in totals.items())

    schema = "block bigint, sums binary"
    block_sums = (
        texts.mapInArrow(compute_partition_gradient, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
        .toArrow()
    )
    softmax_broadcast.destroy()
    gradient = np.zeros(shape, dtype=np.float32)
    for block_id, block in deserialize_blocks(block_sums):
        gradient.reshape(GRADIENT_BLOCKS, -1)[block_id] = block
    return gradient
