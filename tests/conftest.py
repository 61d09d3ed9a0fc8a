import os

import pyarrow.parquet as pq
import pytest

from coverlake.cli import main
from coverlake.session import build_session
from coverlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import reopened, collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with a half-hour offset and DST to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def command(warehouse, capsys):
    """Run a CLI command against the warehouse, simulating a new application, and return stdout."""

    def run_command(name, *args):
        capsys.readouterr()
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--prefix",
            reopened(warehouse).prefix,
        ]
        main([name, *map(str, args), *warehouse_args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def query(warehouse, tmp_path):
    """Run SQL against the warehouse, simulating a new application, and return the sorted rows."""

    def run_query(statement):
        prefix = reopened(warehouse).prefix
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", prefix]
        output_path = str(tmp_path / prefix)
        main(
            [
                "sql",
                statement.replace("FROM ", f"FROM {prefix}"),
                *warehouse_args,
                "--output",
                output_path,
            ]
        )
        return collect_sorted_rows(pq.read_table(output_path))

    return run_query
