import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.building import TableBuilder
from weatherlake.operators.skew import SKEW_THRESHOLD_CONF
from weatherlake.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Enlarge the codegen cache: compilation dominates the runtime of the suite's thousands of tiny jobs.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def build(spark) -> TableBuilder:
    return TableBuilder(spark)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def stored_frames(spark, monkeypatch) -> list[DataFrame]:
    """Capture every checkpointed or written DataFrame, since their plans are truncated from the final lineage."""
    captured_dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: captured_dfs.append(df) or write(df))
    )
    return captured_dfs


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture
def heavy_keys_split(spark) -> Iterator[None]:
    """Lower the skew threshold so that small inputs exercise the skew-handling plans."""
    with settings_changed(spark, {SKEW_THRESHOLD_CONF: "3"}):
        yield


@pytest.fixture
def unusual_session(spark) -> Iterator[None]:
    """Set a non-UTC session time zone and disable ANSI mode. Results must not depend on either setting."""
    with settings_changed(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        yield
