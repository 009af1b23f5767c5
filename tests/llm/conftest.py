from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def make_corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables as Parquet to a new corpus directory."""

    def write_corpus(**tables: DataFrame) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(str(corpus_dir / f"{name}.parquet"))
        return str(corpus_dir)

    return write_corpus
