from __future__ import annotations

import pytest

from sievehouse.sources.files import FileSystem
from sievehouse.sources.warehouse import Warehouse
from tests.hostile_tables import write_fuzzed_copy
from tests.support import SimulatedCrash, data_dir, local_session


def pytest_addoption(parser):
    parser.addoption(
        "--scale", help="compare the queries on these tables instead of damaged ones"
    )


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def crm_dir(request, tmp_path_factory) -> str:
    if scale := request.config.getoption("--scale"):
        return data_dir(scale)
    return write_fuzzed_copy(data_dir("sf0.01"), tmp_path_factory.mktemp("crm"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def cut_power(monkeypatch):
    """Inject failures: each registered path fragment crashes the job once, just before a matching commit."""
    pending_failures: dict[str, type[BaseException]] = {}
    original_write_text = FileSystem.write_text

    def write_or_fail(self, path: str, text: str) -> None:
        for path_fragment in pending_failures:
            if path_fragment in path:
                raise pending_failures.pop(path_fragment)(path_fragment)
        original_write_text(self, path, text)

    monkeypatch.setattr(FileSystem, "write_text", write_or_fail)
    return lambda path_fragment, error=SimulatedCrash: pending_failures.update(
        {path_fragment: error}
    )
