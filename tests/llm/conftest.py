import pytest

from tests.llm.support import SMALL_BATCH_SETTINGS
from tests.support import settings


@pytest.fixture
def scattered(spark):
    """A session where groups span Arrow batches and partitions, with auto-broadcast disabled."""
    with settings(spark, SMALL_BATCH_SETTINGS):
        yield spark
