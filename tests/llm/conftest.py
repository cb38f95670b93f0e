"""Corpus fixtures shared across the operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, PASSAGE, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        EDGE_CASE_ROWS,
        labels=[
            (7, 1, 1),
            (3, 0, 0),
            (16, 1, 0),
            (20, 1, 0),
            (21, None, None),
            (None, 1, 1),
        ],
        benchmark=[
            (10, PASSAGE),
            (9, PASSAGE[:120]),
            (9, "one"),
            (None, "end"),
            (4, None),
            (5, "!"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
