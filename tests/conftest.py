import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensepick.plans.inputs import InputTables
from sensepick.session import get_session
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.sql.ui.explainMode": "simple",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def shared_indexes():
    """Memoize the read-only tables that most queries derive, so each is built once per session."""
    cache = {}

    def memoize(method):
        def wrapper(inputs, *args, **kwargs):
            key = method, inputs.data_dir, *args, *kwargs.values()
            if key not in cache:
                cache[key] = method(inputs, *args, **kwargs)
            return cache[key]

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("outlines", "index", "trained_index", "store_trained_index"):
            patch.setattr(InputTables, name, memoize(getattr(InputTables, name)))
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root, tmp_path_factory) -> str:
    """Write the sf0.001 tables with hand-written edge case rows appended and return the folder."""
    folder = tmp_path_factory.mktemp("small")
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_cases = [dict(zip(base_table.column_names, row)) for row in rows]
        table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(edge_cases, base_table.schema)]
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def small(spark, small_dir) -> InputTables:
    return InputTables(spark, small_dir)


@pytest.fixture(scope="session")
def stored_index(small) -> str:
    """Return the location of the small dataset's index, which includes a trained classifier."""
    return small.store_trained_index()


@pytest.fixture(scope="session")
def medium(spark, data_root) -> InputTables:
    """Return input tables large enough to train a topic model."""
    return InputTables(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_index(medium):
    return medium.index()
