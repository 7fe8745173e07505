import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.bpe import Tokenizer


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def table(spark):
    """Provide a factory that builds a three-partition DataFrame from tuples."""

    def create_df(rows, schema: str = "doc_id bigint, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        return spark.createDataFrame(arrow_table).repartition(3)

    return create_df


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Tokenizer.load()
