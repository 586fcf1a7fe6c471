"""A large factorisation caches most iterations on the executors and recovers from cache loss."""

import numpy as np
import pyarrow as pa
import pytest
from footfall.plans import checkpoints
from tests.support import settings


def test_cached_states_are_unpersisted_on_error(spark):
    with pytest.raises(KeyError), checkpoints.cached_states() as cache_state:
        state = cache_state(spark.range(7))
        assert state.storageLevel.useMemory
        raise KeyError
    assert not state.storageLevel.useMemory
