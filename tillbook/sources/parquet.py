"""Read and write plain Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.files import literal_path


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read `paths` without glob expansion. Passing `schema` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_path, paths))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not already exist, and read it back."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, schema=df.schema)
