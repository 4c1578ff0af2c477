"""Data folder fixtures for the corpus tests."""

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            ds.dataset(f"{small_dir}/{name}").schema.empty_table(), folder / name
        )
    return str(folder)
