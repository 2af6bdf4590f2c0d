"""Filter full document rows using keep/drop decisions computed on a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    sha2,
    struct,
    to_json,
    unhex,
)

from weatherlake.llm.texts import text_or_empty
from weatherlake.operators.ranking import deduplicate_by_key
from weatherlake.operators.skew import BROADCAST_ROWS
from weatherlake.session import materialize_table


def row_key() -> Column:
    """Return a 32-byte digest of id and text, usable as a join key even when ids are null or duplicated."""
    return unhex(sha2(concat(to_json(array("doc_id")), text_or_empty()), 256))


def select_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` marked ``kept`` in ``decisions``.

    ``decisions`` must have one row per document. Texts are shuffled at most once: the shuffle is
    skipped if the dropped keys are few enough to broadcast and no retained key is duplicated.
    """
    key_stats = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicated = materialize_table(
        key_stats.filter(~col("kept") | (col("rows") > 1))
    )
    dropped_count, duplicate_count = dropped_or_duplicated.agg(
        count_if(~col("kept")), count_if("kept")
    ).first()
    dropped_keys = dropped_or_duplicated.filter(~col("kept")).select("row_key")

    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("document"))
    if dropped_count > BROADCAST_ROWS:
        return (
            deduplicate_by_key(keyed_docs, ["row_key"])
            .join(dropped_keys, "row_key", "anti")
            .select("document.*")
        )
    retained_docs = keyed_docs.join(broadcast(dropped_keys), "row_key", "anti")
    return (
        deduplicate_by_key(retained_docs, ["row_key"])
        if duplicate_count
        else retained_docs
    ).select("document.*")
