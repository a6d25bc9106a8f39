import os

import pytest

from irisvec.session import local_session

TABLES = [
    "image_files",
    "ingest_log",
    "image_vectors",
    "wiki_articles",
    "search_requests",
    "vector_changes",
    "collection_specs",
    "pages",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session("irisvec-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
