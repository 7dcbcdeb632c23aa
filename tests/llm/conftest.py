"""Fixtures that write corpus tables for the named query and pipeline tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4", "toxic": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
    "pages": {"page_id": "i8", "url": "str", "html": "str"},
}


@pytest.fixture(scope="session")
def make_corpus(tmp_path_factory):
    """Return a factory that writes records as Parquet tables in a new directory. Omitted tables are empty."""

    def write_corpus(**tables: list[dict]) -> str:
        corpus_dir: Path = tmp_path_factory.mktemp("corpus")
        for name, fields in SCHEMAS.items():
            table = pa.Table.from_pylist(
                tables.get(name, []), pa.schema(fields.items())
            )
            pq.write_table(table, corpus_dir / f"{name}.parquet")
        return str(corpus_dir)

    return write_corpus
