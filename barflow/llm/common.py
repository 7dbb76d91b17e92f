"""Shared pieces of the corpus operators: whole rows carried aside, stage cuts, table loading.

Operators read only the columns they name.  Where a result keeps the input's
columns, the input row travels in one struct column, so a column of the input
can have any name without meeting an operator's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import checkpoint_dir
from barflow.tables import load

# A word is a run of characters other than the space and the ASCII controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Column that carries the whole input row through an operator.
ROW = "__row"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "documents")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "embeddings")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then neither repeat its work nor depend on executors that held it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_key(id_col: str, text_col: str):
    """A 64-bit key of a document row: equal only for rows equal in id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def with_text(df: DataFrame, text, like: DataFrame, text_col: str = "text",
              chars_col: str = "n_chars") -> DataFrame:
    """The rows carried in ``ROW`` with a new text, its length renewed where the table has one."""
    out = []
    for field in like.schema.fields:
        if field.name == text_col:
            out.append(text.cast(field.dataType).alias(text_col))
        elif field.name == chars_col:
            out.append(F.length(text).cast(field.dataType).alias(chars_col))
        else:
            out.append(F.col(f"{ROW}.`{field.name}`").alias(field.name))
    return df.select(out)
