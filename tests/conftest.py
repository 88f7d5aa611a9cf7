import tempfile

import pytest

from snapledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(master="local[4]", app_name="snapledger-tests", shuffle_partitions=8,
                      checkpoint_dir=ckpt,
                      extra_conf={"spark.driver.memory": "4g",
                                  "spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
