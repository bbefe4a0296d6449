import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollcall.llm.subwords import DEFAULT_TOKENIZER_FILE, SubwordTokenizer
from tests.llm.support import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Edge-case documents in multiple Parquet files, with extra columns that conflict with internal column names."""
    path = str(tmp_path_factory.mktemp("odd_corpus") / "documents.parquet")
    with_conflicting_columns(documents(spark, edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def subwords():
    return SubwordTokenizer()


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that returns token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
