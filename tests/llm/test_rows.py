from collections import Counter

import pytest
from pyspark.sql.functions import zeroifnull

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, row_multiset
from weatherlake.llm.rows import select_retained_documents, row_key


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_unchanged_row_per_retained_key(
    odd_docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("weatherlake.llm.rows.BROADCAST_ROWS", broadcast_rows)
    keep_flags_df = odd_docs.select(
        row_key().alias("row_key"), (zeroifnull("doc_id") % 2 == 0).alias("kept")
    )
    retained_df = select_retained_documents(odd_docs, keep_flags_df)
    rows = row_multiset(retained_df)
    assert retained_df.dtypes == odd_docs.dtypes and rows <= row_multiset(odd_docs)
    expected = {
        (doc_id, text or "")
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        if (doc_id or 0) % 2 == 0
    }
    assert Counter(
        (doc_id, text or "") for doc_id, text, *_ in rows.elements()
    ) == Counter(expected)
