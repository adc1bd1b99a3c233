"""Shared helpers for corpus operators: row keys, result joins and text conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Build a `key` column for joining results back to rows, even with null or duplicate ids.

    Rows with the same id and text share a key and receive the same result.
    """
    # Match the stored key's type exactly so a join and a window on the key can share a shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE).alias("key")


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_result(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left-join the single value column of `results` as `output_col`. Its `key` must be unique."""
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.drop(output_col).withColumn(join_key, row_key())
    return keyed_docs.join(results.toDF(join_key, output_col), join_key, "left").drop(
        join_key
    )


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Replace `text` with `edited_text` where non-null, dropping rows where the edit is blank."""
    temp_col = unique_column_name(docs, "edited")
    # Wrap the expression in explode so it is evaluated once; the filter would otherwise repeat it.
    edited_docs = docs.withColumn(temp_col, F.explode(F.array(edited_text)))
    filtered_docs = edited_docs.filter(
        F.isnull(temp_col) | F.col(temp_col).rlike(r"\S")
    )
    return filtered_docs.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)
