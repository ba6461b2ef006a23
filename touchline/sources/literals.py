"""Build small DataFrames from driver-side data, such as candidate scores."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from touchline.functions.expressions import collection_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame in row order. Unlike ``createDataFrame``, starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    array_literal = collection_literal(records, f"array<{struct_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(array_literal))
