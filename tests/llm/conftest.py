"""DuckDB fixture with views over the text tables in the test data directory."""

from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def medium_database(medium_data):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(
                str(Path(medium_data, f"{table_name}.parquet"))
            ).create_view(table_name)
        yield connection
