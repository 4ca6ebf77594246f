import os
import sys
import time

import pytest

# Collected timestamps are converted with the Python process's local zone;
# pin it so expected values do not depend on the machine.
os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def session_builder():
    from shoreflow.session import build_session
    return build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory, session_builder):
    session = session_builder("local[4]", app_name="shoreflow-tests", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
