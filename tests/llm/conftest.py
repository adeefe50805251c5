import random

import pytest

from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test twice: with small lookup tables broadcast, and with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONFIG_KEY)
