"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    DIRTY_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["odd_corpus", "given_dir", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def unruly(spark):
    return with_conflicting_columns(create_documents_df(spark, DIRTY_DOCUMENTS))


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast and partition coalescing off to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session
