"""Tables that jobs of this package keep between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmix.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint folder and read back: later steps neither compute
    it again nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
