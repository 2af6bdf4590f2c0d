"""Exact deduplication with skew-safe aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: within each task, then by digest and salt, then by digest.
Each stage also groups by the full text, so the digest only co-locates rows and a hash collision
never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from weatherlake.llm.texts import text_or_empty
from weatherlake.operators.ranking import last_per_key
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize_table

Digest = Callable[[Column], Column]

# Number of tasks across which the duplicates of one text are spread.
NUM_SALT_BUCKETS = 256

# A repeated digest is salted if it covers over 1/SALTED_DIGESTS of the rows, which bounds the broadcast size.
# Any other digest can be aggregated in a single task, so its text is shuffled only once.
SALTED_DIGESTS = 100_000


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def exact_duplicates(docs: DataFrame, *, digest: Digest = sha256) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``.

    Only identical texts are duplicates, and null text is treated as empty. The largest id in each
    group is kept. Repeated rows each count toward the group size and get the same result. Null ids
    sort first, so they are kept only if every id in the group is null. Other columns are ignored,
    and empty input returns no rows.
    """
    marked = _mark_duplicates(
        docs.select("doc_id", text_or_empty().alias("text")), digest
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(docs: DataFrame, *, digest: Digest = xxhash64) -> DataFrame:
    """Keep one row per distinct text, chosen as in ``exact_duplicates``, with all columns unchanged.

    Ties on both id and text are broken arbitrarily. The other columns are carried through all three
    aggregation stages, which avoids a join back to the input.
    """
    packed = docs.select(text_or_empty().alias("text"), struct("*").alias("document"))
    # Clear the text inside the struct. Until it is restored, the field only records whether it was null.
    doc_without_text = col("document").withField(
        "text", when(col("document.text").isNotNull(), "")
    )
    texts = packed.select(
        "text", doc_without_text.alias("document"), digest(col("text")).alias("digest")
    )
    salted = _salt_hot_keys(texts, materialize_table(texts.select("digest"))).drop(
        "count"
    )

    deduplicated_by_salt = last_per_key(
        salted, ["digest", "salt", "text"], ["document.doc_id"]
    )
    complete = deduplicated_by_salt.filter(col("salt").isNull()).drop("salt")
    partial = deduplicated_by_salt.filter(col("salt").isNotNull()).drop("salt")
    deduplicated = complete.unionByName(
        last_per_key(partial, ["digest", "text"], ["document.doc_id"])
    )
    restored_doc = col("document").withField("text", concat("document.text", "text"))
    return deduplicated.select(restored_doc.alias("document")).select("document.*")


def _mark_duplicates(texts: DataFrame, digest: Digest) -> DataFrame:
    """Replace the ``text`` column with ``digest``, ``keep_id``, ``group_size`` and ``kept``."""
    texts = texts.withColumn("digest", digest(col("text")))
    doc_digests = materialize_table(texts.drop("text"))
    salt_aggregates = _salt_winners(_salt_hot_keys(texts, doc_digests))
    # Unsalted groups are already fully aggregated, so drop their text and count each as one distinct text.
    is_unsalted = col("salt").isNull()
    groups = salt_aggregates.groupBy("digest", when(~is_unsalted, col("text"))).agg(
        *_group_aggregates(), greatest(count_if(is_unsalted), lit(1)).alias("contents")
    )
    digest_stats = materialize_table(
        groups.groupBy("digest").agg(
            *_group_aggregates(), (F.sum("contents") > 1).alias("collides")
        )
    )

    # A digest verified to have no collisions is sufficient as the join key.
    marked = salted_join(
        doc_digests, digest_stats.filter(~col("collides")).drop("collides"), ["digest"]
    )
    collisions = digest_stats.filter("collides")
    if not collisions.isEmpty():
        marked = marked.unionByName(
            _mark_duplicates_by_text(texts.join(collisions, "digest", "semi"))
        )
    return marked.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def _salt() -> Column:
    # Use one salt per partition so that its duplicates are combined into one row before the shuffle.
    return spark_partition_id() % NUM_SALT_BUCKETS


def _salt_hot_keys(texts: DataFrame, doc_digests: DataFrame) -> DataFrame:
    hot_keys = (
        doc_digests.groupBy("digest")
        .count()
        .filter(col("count") > max(1, doc_digests.count() / SALTED_DIGESTS))
    )
    joined = texts.join(broadcast(hot_keys), "digest", "left")
    return joined.withColumn("salt", when(col("count").isNotNull(), _salt()))


def _salt_winners(salted: DataFrame) -> DataFrame:
    """Run the first two stages: Spark's partial aggregate deduplicates locally, and its final aggregate merges per salt."""
    by_salt = salted.groupBy("digest", "salt", "text")
    return by_salt.agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))


def _group_aggregates() -> list[Column]:
    return [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]


def _mark_duplicates_by_text(texts: DataFrame) -> DataFrame:
    """Resolve hash collisions by joining rows to their group on the full text as well as the digest."""
    groups = (
        _salt_winners(texts.withColumn("salt", _salt()))
        .groupBy("digest", "text")
        .agg(*_group_aggregates())
    )
    return salted_join(texts, groups, ["digest", "text"]).drop("text")
