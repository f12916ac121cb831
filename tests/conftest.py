import pytest

from riskframe.session import build_session
from tests.made_up import write_edge_case_tables, write_tables_with_signal
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_tables_with_signal(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="module", params=["planted", "sample"])
def learnable_dir(request, planted_dir, medium_dir):
    """Return a data directory with enough rows and signal to train a model."""
    return planted_dir if request.param == "planted" else medium_dir
