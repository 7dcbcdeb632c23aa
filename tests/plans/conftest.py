"""Staging, document and target table fixtures. All data, including corrupted text, is synthetic."""

import pytest

from stagelift.leads import STAGING_SCHEMA, TARGET_SCHEMA
from tests.plans.examples import DOCUMENTS, EXISTING_TARGET_ROWS, STAGED
from tests.support.rows import DOCUMENT_SCHEMA


@pytest.fixture
def staging(make_table):
    return make_table(STAGED, STAGING_SCHEMA)


@pytest.fixture
def documents(make_table):
    return make_table(DOCUMENTS, DOCUMENT_SCHEMA)


@pytest.fixture
def target(make_table):
    return make_table(EXISTING_TARGET_ROWS, TARGET_SCHEMA)
