"""Fixtures shared by the corpus preparation tests."""

import pytest

from tillworks.llm.pieces import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
