"""Reader for phrase dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from spanmill.sources.tables import read_parquet


def read_dictionary(
    spark: SparkSession, path: str, file_format: str = "text"
) -> DataFrame:
    """Read a dictionary (``phrase, edition``) from UTF-8 ``text`` with one phrase per line, or a ``parquet`` table."""
    if file_format == "text":
        return spark.read.text(path).selectExpr("value AS phrase", "1 AS edition")
    if file_format == "parquet":
        return read_parquet(spark, path, "dictionary_lines")
    raise ValueError(
        f"a dictionary is stored as 'text' or 'parquet', not as {file_format!r}"
    )
