"""Small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.session import run_dir


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` as a Parquet table in the shared folder, so that later steps read it
    instead of computing it again and losing an executor loses none of it."""
    spark = table.sparkSession
    path = run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


#: A key that more than one in so many rows hold is frequent.  There can be no more such keys than this.
FREQUENT_SHARE = 2_000


def join_counted(rows: DataFrame, counted: DataFrame, on: list[str], total: int) -> DataFrame:
    """``rows`` joined to ``counted``, which has each key once and in ``n`` how many of the
    ``total`` rows hold it.

    The few frequent keys are broadcast, so their rows stay where they are; a task that gets
    the rows of any other key gets no more than one in ``FREQUENT_SHARE`` of all for it.
    """
    frequent = F.col("n") > F.lit(total // FREQUENT_SHARE)
    hot = F.broadcast(counted.filter(frequent).drop("n"))
    rest = rows.join(hot.select(on), on, "left_anti").join(counted.filter(~frequent).drop("n"), on)
    return rows.join(hot, on).unionByName(rest)


def unused(columns: list[str], name: str) -> str:
    """``name``, with underscores in front until no column has it (Spark ignores case)."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def quoted(name: str) -> Column:
    """The column called ``name``, whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")
