"""Fixtures that load the sample corpus as plain Python objects."""

import pyarrow.parquet as pq
import pytest

from ledgersift.sources.tables import table_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Map document id to text for the smallest realistic corpus."""
    documents = pq.read_table(table_path(sample_dir, "documents")).to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
