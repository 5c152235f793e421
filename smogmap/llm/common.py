"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def steps_folder(spark: SparkSession) -> str:
    """A fresh folder for steps that ``remove_steps`` can clear together."""
    return f"{work_dir(spark)}/smogmap/llm/{uuid.uuid4().hex}"


def saved(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only reading the files again,
    and the planner knows the table's true size.  Shuffle files of the step go
    as soon as it is written.
    """
    path = f"{folder or steps_folder(spark)}/{name}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_steps(spark: SparkSession, folder: str) -> None:
    """Remove steps that no later result reads; ``folder`` comes from ``steps_folder`` of the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique, fixed row number in column ``name``; ids may repeat or be null."""
    return saved(spark, df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def numbered_by_id(spark: SparkSession, df: DataFrame, id_col: str | None, name: str) -> DataFrame:
    """``df`` with a unique row number that rises with the id.

    Unique whole ids serve as they are, and nothing is copied; ``df`` is then
    read again wherever it is used.  Otherwise rows are sorted and written,
    null ids first and equal ones in a fixed order.
    """
    if id_col and dict(df.dtypes)[id_col] in ("int", "bigint"):
        rows, ids = df.agg(F.count("*"), F.count_distinct(id_col)).first()
        if rows == ids:
            return df.withColumn(name, F.col(id_col).cast("long"))
    return numbered(spark, df.orderBy(id_col) if id_col else df, name)


def whole_text(column: str) -> Column:
    """The text of a column, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_words(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split()


def in_batches(pieces, rows: int = 1 << 18):
    """Join small dicts of equally long columns into data frames of about ``rows`` rows."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(next(iter(piece.values())))
        if size >= rows:
            yield pd.DataFrame({c: np.concatenate([p[c] for p in held]) for c in held[0]})
            held, size = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([p[c] for p in held]) for c in held[0]})
