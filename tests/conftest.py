import os
from collections.abc import Callable, Iterable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from duebook.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, write_source

# The suite runs thousands of tiny queries, which do not benefit from the optimizing JIT or a large young generation.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn1g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Without Hadoop's native library, every checksum file and every rename on a local disk spawns a subprocess.
FAST_LOCAL_FS_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        **FAST_LOCAL_FS_CONF,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    """Force small test tables through the shuffle, salting and block-based code paths used for large data."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_source(data_folder: str) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_source(data_folder: str) -> str:
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows, keyed by table name, to a new source folder."""

    def create_source(**tables: Iterable[Mapping]) -> str:
        return write_source(tmp_path_factory.mktemp("source"), tables)

    return create_source
