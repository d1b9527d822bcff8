"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from demandloom.llm.packing import TOKENIZER_FILE
from demandloom.llm.tables import read_documents
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_rows
from tests.support import make_df


@pytest.fixture(scope="session")
def awkward_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    docs_df.repartition(3).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


@pytest.fixture
def awkward(spark, awkward_corpus_dir):
    return read_documents(spark, awkward_corpus_dir)


@pytest.fixture(params=["data_dir", "awkward_corpus_dir"])
def any_corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_documents(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer
