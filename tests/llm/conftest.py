import pytest

from cellmeter.llm import tables
from tests.llm.support import make_edge_case_rows, generate_text, write_table


def _write_corpus(folder, documents, pages, labels, benchmark) -> str:
    write_table(folder, "documents", documents, tables.DOCUMENTS_SCHEMA)
    write_table(folder, "pages", pages, tables.PAGES_SCHEMA)
    write_table(folder, "labels", labels, tables.LABELS_SCHEMA)
    write_table(folder, "benchmark", benchmark, "item_id bigint, text string")
    return str(folder)


@pytest.fixture(scope="session")
def sample_corpus(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    pages = [
        (3, "http://a.example/", "<p>é</p>"),
        (1, None, "<p>é</p>"),
        (2, "x", None),
        (4, "", ""),
        (None, None, "alone"),
    ]
    labels = [
        (4, 1, 0),
        (2, 0, None),
        (None, 1, 1),
        (6, None, None),
        (6, 1, 0),
        (6, 1, 0),
        (-7, 1, 0),
    ]
    benchmark = [
        (10, generate_text("twin", 20)),
        (9, generate_text("twin", 14)),
        (9, generate_text("twin", 14)),
        (1, None),
        (None, "one"),
    ]
    return _write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        make_edge_case_rows(),
        pages,
        labels,
        benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [], [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")
