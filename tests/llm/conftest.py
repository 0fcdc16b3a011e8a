import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagtide.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary, read_tokenizer
from tagtide.sources.tables import table_path


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ[TOKENIZER_DIR_ENV_VAR]


@pytest.fixture(scope="session")
def tokenizer_file(spark):
    return read_tokenizer(spark)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file):
    return Tokenizer.from_buffer(tokenizer_file)


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file):
    return Vocabulary.parse(tokenizer_file)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(table_path(sample_dir, "documents"))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
