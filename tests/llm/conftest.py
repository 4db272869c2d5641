import pytest

# Made-up documents: nulls, an empty and a blank text, ties, repeated rows, a long
# text, and columns whose names an operator might want for itself.
COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars int, id long, key string, cell int, row string, "
    "class string, tokens int, copies int, kept boolean, level0 string, n_words int, size int"
)
BASE = "The quick brown fox jumps over the lazy dog while seven wise owls look on from old trees"
VARIED = " ".join(f"word{i} thing{i * 7 % 101}" for i in range(120))


def _row(doc_id, text, lang="en", source="src1"):
    return (doc_id, text, lang, source, len(text or ""), 1, "k", 2, "r", "c", 3, 4, False, "l", 5, 6)


ROWS = [
    _row(1, BASE), _row(2, BASE), _row(2, BASE), _row(3, None, None, None), _row(4, ""), _row(5, " \n\t "),
    _row(None, BASE), _row(None, "only here"), _row(6, VARIED), _row(7, VARIED + " end"), _row(8, VARIED, "fr", "src2"),
    _row(9, "spam spam " * 3000, "de", "src3"), _row(10, VARIED.upper(), "fr", None), _row(3, "other text under a used id"),
    _row(11, "naïve façade \U0001f642 漢字 </s> <s> ▁▁ \x00 end"), _row(12, "x"), _row(13, "line one here\nline one here\nline two"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
