import pytest


@pytest.fixture(autouse=True)
def small_batches_and_no_automatic_broadcasts(setting):
    """Make small inputs cross batch and partition boundaries the way large inputs do."""
    setting("spark.sql.shuffle.partitions", "4")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
