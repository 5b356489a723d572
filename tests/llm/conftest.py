"""Fixtures for the corpus test datasets."""

from __future__ import annotations

import pytest

from tests.llm.corpus import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def corpora(spark, folders, tmp_path_factory) -> dict[str, str]:
    """Return paths to the generated corpora, a small edge-case corpus and an empty corpus."""
    labels = [
        (0, 1, 0),
        (1, 1, 0),
        (1, 1, 0),
        (2, None, None),
        (None, 1, 1),
        (20, 0, 0),
    ]
    rows_by_table = {
        "documents": edge_case_documents(),
        "labels": [*labels, (99, 1, 1)],
    }
    edge_case_dir = write_corpus(spark, tmp_path_factory.mktemp("odd"), **rows_by_table)
    return folders | {
        "odd": edge_case_dir,
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty")),
    }
