import pytest

from spanmill.llm.pii import PiiDetector, train_pii_detector
from spanmill.llm.pii_examples import generate_synthetic_examples
from spanmill.operators.joins import BROADCAST_SETTING
from spanmill.session import session_settings
from spanmill.sources.storage import temporary_scratch

BROADCAST_THRESHOLDS = {"sifted": 2048, "shuffled": -1}


@pytest.fixture(params=["broadcast", *BROADCAST_THRESHOLDS])
def join_strategy(request, spark):
    """Run a test with each join strategy: broadcast, Bloom filter prefiltering, and plain shuffle."""
    settings = {}
    if request.param in BROADCAST_THRESHOLDS:
        settings = {
            BROADCAST_SETTING: BROADCAST_THRESHOLDS[request.param],
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    with session_settings(spark, settings):
        yield request.param


@pytest.fixture(scope="session")
def detector(session) -> PiiDetector:
    with temporary_scratch(session):
        return train_pii_detector(generate_synthetic_examples(session))
