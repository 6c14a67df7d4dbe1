"""Shared data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import edge_case_documents, edge_case_pages, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case documents and pages with nulls, duplicates and ties."""
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), edge_case_documents(), edge_case_pages()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus with no documents or pages."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["small_data", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """A data directory, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
