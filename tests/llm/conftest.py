"""Rows that every operator of the subpackage must cope with."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, quality string, key string, data string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from ``(doc_id, text)``, with further columns named like the operators' own."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", None, "x", "x", "x", "x") for i, t in rows], SCHEMA)

    return make


PROSE = "\n".join(f"Line {i} tells of river number {i * 7} and of the {i + 3} boats that pass it every day of week {i * 3}." for i in range(9))
ODD = [(1, PROSE), (1, PROSE), (2, None), (3, ""), (4, " \n\t"), (None, "one word"), (5, "é漢字 " * 3000), (6, "x" * 50_000), (7, PROSE[:-20])]


@pytest.fixture(params=["odd", "empty"])
def odd_rows(request):
    return ODD if request.param == "odd" else []
