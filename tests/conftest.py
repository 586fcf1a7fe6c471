"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark.sql.types import StructType

from footfall.operators.cells import CellIndex
from footfall.plans.checkpoints import clear_scratch
from footfall.session import build_session
from tests import awkward_data, planted_data
from tests.support import arrow_table, data_dir, write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward,empty",
        help="comma-separated data sets on which every query is compared with its SQL: "
        "folders below TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption(
        "--quality-data",
        help="a folder below TEST_DATA_DIR on which to judge models, in place of planted data",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[*]", {"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a StructType or DDL string."""

    def create_df(rows, schema):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(arrow_table(rows, schema), schema).coalesce(2)

    return create_df


@pytest.fixture
def trusted_index(monkeypatch):
    """Force every search of a large catalogue to use its index, regardless of cost."""
    monkeypatch.setattr(CellIndex, "pays_off", lambda *_: True)


@pytest.fixture
def index_verdicts(monkeypatch):
    """Return a list that records whether each search of a large catalogue used its index."""
    decisions = []
    original_pays_off = CellIndex.pays_off

    def record_decision(*args):
        decisions.append(original_pays_off(*args))
        return decisions[-1]

    monkeypatch.setattr(CellIndex, "pays_off", record_decision)
    return decisions


@pytest.fixture(scope="session")
def learnable(request, tmp_path_factory):
    """Provide a dataset with enough signal for held-out accuracy to be meaningful."""
    if name := request.config.getoption("quality_data"):
        return data_dir(name)
    return write_dataset(tmp_path_factory.mktemp("planted"), **planted_data.tables())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Provide a small edge-case dataset with nulls, duplicates, ties, hot keys and 64-bit ids."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward_data.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Provide a dataset in which every table except the model's layer weights is empty."""
    layers = awkward_data.build_tables()["layer_weights"]
    return write_dataset(tmp_path_factory.mktemp("empty"), layer_weights=layers)
