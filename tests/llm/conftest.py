import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    """Return a function that reads selected columns of a sample table as a list of tuples."""

    def read_rows(table, *columns):
        return list(
            zip(
                *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
