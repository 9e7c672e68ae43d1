"""Logistic regression training for binary outcomes."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, expr, lit

from starloom.sources.scratch import ScratchSpace


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model to a boolean label and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    label = col(label_col).cast("double").alias("label")
    with ScratchSpace(df.sparkSession) as scratch:
        train_df, metrics = scratch.save_measured(
            df.select(*feature_cols, label),
            rows=count("*"),
            hits=expr("count_if(label = 1)"),
        )
        if metrics["hits"] in (0, metrics["rows"]):
            return lit((metrics["hits"] + 1) / (metrics["rows"] + 2))
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            assembler.transform(train_df)
        )
    terms = (
        float(w) * col(name)
        for w, name in zip(model.coefficients, feature_cols, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
