"""DataFrame utilities shared by the operators.

Column name collisions are handled consistently: a result column replaces an input column of the
same name, and no other input column is read or modified, regardless of its name.
"""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lower,
    octet_length,
    translate,
    when,
)
from pyspark.sql.types import StructType

from slidetally.llm.arrays import release_memory, split_by_weight

# Bytes of text a task processes at a time. Bounds memory use unless a single text is larger.
CHUNK_BYTES = 2 * 2**20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[list]]


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def iter_chunks(
    batches: Iterator, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator:
    """Split record batches into chunks with about ``limit`` bytes of text in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in split_by_weight(sizes, limit))


def compute_struct(batch_fn: BatchFunction, schema: str, **inputs: Column) -> Column:
    """Compute a struct column of ``schema`` with an Arrow UDF. Only ``inputs`` leave the JVM.

    ``batch_fn`` receives a task's input batches and yields lists of result arrays. Output batches
    may be of any size, but must add up to one value per input row.
    """
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def compute_fields(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.StructArray.from_arrays(columns, field_names)
            del columns
        release_memory()

    # The UDF is deterministic, but the flag stops Spark from evaluating it twice for a filter.
    udf = arrow_udf(compute_fields, return_type).asNondeterministic()
    return udf(F.struct(*[value.alias(name) for name, value in inputs.items()]))


def with_computed_columns(
    df: DataFrame, batch_fn: BatchFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add a column to ``df`` for each field returned by ``compute_struct``."""
    return with_struct_fields(df, compute_struct(batch_fn, schema, **inputs))


class PassthroughColumns:
    """Temporarily aliases the columns that pass through an operator to avoid name collisions."""

    def __init__(self, df: DataFrame, *drop_cols: str):
        self._rows = df
        self._names = df.drop(*drop_cols).columns
        self.aliases = [f"carried_{i}" for i in range(len(self._names))]

    def beside(self, **inputs: Column) -> DataFrame:
        """Select the aliased passthrough columns, followed by the named ``inputs``."""
        selected = self._rows.select(*map(named, self._names), *inputs.values())
        return selected.toDF(*self.aliases, *inputs)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the passthrough columns under their original names, then ``result_cols``."""
        return df.select(*self.aliases, *map(named, result_cols)).toDF(
            *self._names, *result_cols
        )
