from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystar.llm.jobs import default_tokenizer
from tallystar.operators.frames import from_records

# Column names the operators use internally, added to test inputs to expose name collisions.
_CONFLICTING_COLUMNS = (
    "key",
    "spans",
    "score",
    "words",
    "start",
    "kept",
    "held_out",
    "bucket",
    "_salt",
)


@pytest.fixture(scope="session")
def corpus(spark) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs.

    The DataFrame has three partitions and includes the conflicting columns.
    """

    def create_documents_df(rows: list[tuple]) -> DataFrame:
        records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        df = from_records(spark, records, "doc_id long, text string").repartition(3)
        return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})

    return create_documents_df


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
