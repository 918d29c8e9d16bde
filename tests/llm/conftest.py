import os

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.made_up import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """Edge-case documents, with extra columns that collide with the operators' column names."""
    return documents(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    """An empty documents DataFrame."""
    return documents(spark, [], clashing=True)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
