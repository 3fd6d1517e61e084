import random

import pytest

from beatlens.llm.parcels import BUCKET_SETTING, FAN_OUT_SETTING
from beatlens.operators.joins import HOT_KEY_SETTING


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def crowded(settings) -> None:
    """Force large-scale code paths on small inputs: many buckets, multi-stage shuffles, salting."""
    settings({BUCKET_SETTING: "1500", FAN_OUT_SETTING: "3", HOT_KEY_SETTING: "5"})
