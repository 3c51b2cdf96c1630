"""Tests that QUERIES.md stays in sync with the code."""

import inspect
import re
from pathlib import Path

from tillworks.plans.index import discover_queries


def test_every_query_is_listed_with_its_docstring_summary():
    markdown = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \| .* \|$", markdown, re.MULTILINE)
    )
    assert documented_queries == {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
