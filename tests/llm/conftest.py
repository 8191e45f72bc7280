"""Corpus directory fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Edge-case corpus with unique ids and column names that collide with the operators' own."""
    corpus_dir = tmp_path_factory.mktemp("awkward")
    return made_up.write_corpus(
        corpus_dir, made_up.COLLIDING_COLUMNS, **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def broken_ids(tmp_path_factory) -> str:
    """The ``awkward`` corpus plus duplicate rows, duplicate ids and null ids."""
    tables = made_up.add_invalid_ids(made_up.make_edge_case_tables())
    return made_up.write_corpus(
        tmp_path_factory.mktemp("broken"), made_up.COLLIDING_COLUMNS, **tables
    )


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    """Corpus whose tables are all empty."""
    return made_up.write_corpus(tmp_path_factory.mktemp("no-rows"))
