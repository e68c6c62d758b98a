import pytest

from cartloom.llm import corpus
from tests.llm.made_up import edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_shop):
    return sample_shop


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_documents(spark, odd_corpus):
    return corpus.table(spark, odd_corpus, "documents")
