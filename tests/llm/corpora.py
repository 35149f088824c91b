"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from slidetally.llm.frames import named
from slidetally.sources.files import create_local_df
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é no\x1cbreak 😀 \x00",
    "x" * 20_000,
    "x" * 20_000 + "y",
]
# Names that collide with the operators' intermediate columns, plus names that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "shard",
    "to",
    "doc",
    "row",
    "label",
    "count",
    "carried_0",
    "_fields",
    "a.b `c`",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def create_df(spark, values, schema: str = DOCS_SCHEMA) -> DataFrame:
    return create_local_df(spark, list(values), schema)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a column for each conflicting name, using the name as its literal value."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert set(rows(result_df.select(*map(named, CONFLICTING_COLUMNS)))) == {
        tuple(CONFLICTING_COLUMNS)
    }
