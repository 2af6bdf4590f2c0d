import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import create_map, length, lit, xxhash64

from tests.comparing import physical_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, row_multiset
from weatherlake.llm import exact_dedup
from weatherlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, text) for doc_id in ids
        )


def often_colliding(text):
    return length(text) % 40


@pytest.mark.usefixtures("heavy_keys_split")
@pytest.mark.parametrize(
    ("digest", "salted"), [(sha256, 100), (often_colliding, 100), (often_colliding, 2)]
)
def test_groups_identical_texts_regardless_of_hash_collisions(
    odd_docs, monkeypatch, digest, salted
):
    monkeypatch.setattr(exact_dedup, "SALTED_DIGESTS", salted)
    actual = row_multiset(
        exact_duplicates(odd_docs, digest=digest),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == Counter(
        row[:4] for row in reference_exact_duplicates(EDGE_CASE_DOCUMENTS)
    )


def test_dedup_is_case_and_whitespace_sensitive_and_treats_null_as_empty(documents):
    docs = documents([(1, "a"), (2, "A"), (3, "a "), (4, "a"), (5, None), (6, "")])
    assert dict(row_multiset(exact_duplicates(docs), "doc_id", "keep_id").keys()) == {
        1: 4,
        2: 2,
        3: 3,
        4: 4,
        5: 6,
        6: 6,
    }


@pytest.mark.parametrize(
    ("digest", "salted"),
    [(xxhash64, 10**5), (often_colliding, 100), (often_colliding, 2)],
)
def test_keeps_one_unchanged_row_per_text(odd_docs, monkeypatch, digest, salted):
    monkeypatch.setattr(exact_dedup, "SALTED_DIGESTS", salted)
    deduped_df = drop_exact_duplicates(odd_docs, digest=digest)
    rows = row_multiset(deduped_df)
    assert deduped_df.dtypes == odd_docs.dtypes and rows <= row_multiset(odd_docs)
    expected = {
        (doc_id, text)
        for doc_id, _, _, is_retained, text in reference_exact_duplicates(
            EDGE_CASE_DOCUMENTS
        )
        if is_retained
    }
    assert Counter(
        (doc_id, text or "") for doc_id, text, *_ in rows.elements()
    ) == Counter(expected)


def test_preserves_null_text_and_map_columns(documents):
    docs = documents([(1, ""), (2, None), (3, "a"), (4, "a")])
    deduped_df = drop_exact_duplicates(
        docs.withColumn("document", create_map(lit("id"), "doc_id"))
    )
    assert sorted(deduped_df.select("doc_id", "text", "document.id").collect()) == [
        (2, None, 2),
        (4, "a", 4),
    ]
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin", physical_plan(deduped_df))


def test_salts_hot_key_without_python_udfs(documents, monkeypatch):
    winner_dfs, plans = [], []
    salt_winners = exact_dedup._salt_winners
    materialize_table = exact_dedup.materialize_table

    def spy_salt_winners(salted):
        winner_dfs.append(salt_winners(salted))
        return winner_dfs[-1]

    def spy_materialize_table(df):
        plans.append(physical_plan(df))
        return materialize_table(df)

    monkeypatch.setattr(exact_dedup, "_salt_winners", spy_salt_winners)
    monkeypatch.setattr(exact_dedup, "materialize_table", spy_materialize_table)
    plans.append(
        physical_plan(
            exact_duplicates(documents([(n, "hot") for n in range(400)], partitions=4))
        )
    )
    assert winner_dfs[0].count() == 4 and not re.search(
        "Python|Arrow|Pandas", "".join(plans)
    )


def test_empty_input_returns_empty_result(documents):
    assert (
        exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )
