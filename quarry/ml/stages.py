"""Custom ``pyspark.ml`` stages: word count and a sorted-label indexer.

Both work inside ``Pipeline`` and keep their parameters through ``copy``.
Neither uses a Python UDF: word count is a column expression, and the
indexer's model is a small table joined to the data.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import join_small
from quarry.operators.ranking import number_rows


def java_split_count(text: Column) -> Column:
    """Fields of ``text.split(" ")`` in Java: trailing empty fields dropped.

    Only U+0020 separates.  ``""`` gives 1 (one empty field), an all-space
    string gives 0, and leading or inner empty fields count.
    """
    stripped = F.regexp_replace(text, r" +\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, " ", -1)))
        .cast("int")
    )


class WordCount(Transformer, HasInputCol, HasOutputCol):
    """Appends the number of single-space-separated fields of a string column."""

    @keyword_only
    def __init__(self, *, inputCol: str = "text", outputCol: str = "word_count"):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="word_count")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getInputCol()
        dtype = dataset.schema[col].dataType
        if not isinstance(dtype, T.StringType):
            raise TypeError(f"word count needs a string column, {col} is {dtype.simpleString()}")
        return dataset.withColumn(self.getOutputCol(), java_split_count(F.col(col)))


class SimpleIndexer(Estimator, HasInputCol, HasOutputCol):
    """Learns the distinct strings of a column and maps each to 0..n-1 (as a double).

    Labels are numbered in code-point order, so the mapping does not depend on
    frequencies or on partitioning.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "input", outputCol: str = "output"):
        super().__init__()
        self._setDefault(inputCol="input", outputCol="output")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SimpleIndexerModel:
        col = self.getInputCol()
        labels = dataset.select(F.col(col).alias("label")).where(F.col("label").isNotNull()).distinct()
        numbered = number_rows(labels, ["label"], bucket=F.substring("label", 1, 2), out="index", start=0)
        table = numbered.select("label", F.col("index").cast("double").alias("index")).checkpoint(eager=True)
        model = SimpleIndexerModel(labels=table)
        return self._copyValues(model)


class SimpleIndexerModel(Model, HasInputCol, HasOutputCol):
    """Joins each value to its learned index; an unseen value raises an error."""

    def __init__(self, labels: DataFrame | None = None):
        super().__init__()
        self.labels = labels

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col, out = self.getInputCol(), self.getOutputCol()
        table = self.labels.withColumnRenamed("label", col).withColumnRenamed("index", out)
        joined = join_small(dataset, table, col, "left")
        checked = F.when(
            F.col(out).isNull() & F.col(col).isNotNull(),
            F.raise_error(F.concat(F.lit("unseen label: "), F.col(col).cast("string"))).cast("double"),
        ).otherwise(F.col(out))
        return joined.withColumn(out, checked).select(*dataset.columns, out)

    def copy(self, extra=None):
        that = super().copy(extra)
        that.labels = self.labels
        return that
