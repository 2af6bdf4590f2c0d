from collections.abc import Iterator

import pytest

from tests.conftest import settings_changed
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_arrow_table, with_clashing_columns


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return lambda rows, partitions=3: spark.createDataFrame(
        to_arrow_table("documents", rows)
    ).repartition(partitions)


@pytest.fixture(scope="session")
def odd_docs(spark, documents, tmp_path_factory):
    """Edge-case documents: nulls, empty and very long texts, duplicate rows and ids, a hot key, column name collisions."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_clashing_columns(documents(EDGE_CASE_DOCUMENTS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
