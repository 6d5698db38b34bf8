"""Shared Spark session and dataset fixtures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir

import pytest

from dunlin.defaults import CUTOFF_DATE
from dunlin.session import build_session
from tests.support import JobRunner, create_dataset, read_rows, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a time zone far from UTC and executors started outside the package directory.

    Jobs must not depend on either the time zone or the working directory.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
    }
    with chdir(work_dir):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def other_future(tmp_path_factory, sample):
    """The sample dataset with altered outcomes for all invoices still unpaid at the cutoff date."""
    invoices = [
        (
            row
            if row["fecha_pago_real"] and row["fecha_pago_real"] <= CUTOFF_DATE
            else row | {"target_mora": "+60", "dias_mora_real": 55}
        )
        for row in read_rows(sample, "facturas")
    ]
    return create_dataset(
        tmp_path_factory.mktemp("other_future"), sample, facturas=invoices
    )


@pytest.fixture(scope="session")
def run(request, spark, tmp_path_factory):
    """Runner that returns a job's result on a dataset. All jobs declared by the selected tests are submitted up front."""
    with ThreadPoolExecutor(6) as pool:
        runner = JobRunner(spark, pool, tmp_path_factory.mktemp("outputs"))
        for test in request.session.items:
            for marker in test.iter_markers("needs"):
                for job in marker.args[1:]:
                    runner.start(job, request.getfixturevalue(marker.args[0]))
        yield runner
        pool.shutdown(cancel_futures=True)
