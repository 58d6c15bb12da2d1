import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(medium) -> list[dict]:
    """Load the sample corpus as a list of rows."""
    return pq.read_table(f"{medium}/documents.parquet").to_pylist()
