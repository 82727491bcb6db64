import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_sentences, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of edge-case and very long texts, each duplicated, with nulls in every non-ID column."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(1, 30_000),
        generate_sentences(2, 80) + " The MIT License.",
    ] * 2
    sources = [None, "", "a", "B", "é", "🙂", "￮"]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            ((i - 5) * 2**40, text, [None, "en"][i % 2], sources[i % 7])
            for i, text in enumerate(texts)
        ],
        labels=[
            ((i - 5) * 2**40, [None, 0, 1][i % 3], [0, None][i % 2]) for i in range(40)
        ],
        benchmark=list(enumerate([*EDGE_CASE_TEXTS, generate_sentences(2, 30)])),
        pages=[
            (i - 5, [None, "http://example.org/a b\r\n"][i % 2], text)
            for i, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
