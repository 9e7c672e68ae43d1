"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from starloom.functions.dates import cast_to_date
from starloom.functions.rules import any_of
from starloom.sources.scratch import ScratchSpace


def segment_customers(
    sales: DataFrame,
    as_of: date,
    scratch: ScratchSpace,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each customer's RFM metrics and k-means `segment`.

    Receipt count and spending are log-transformed so that a catch-all account does not dominate,
    and all three features are standardized.
    """
    customers = scratch.save(
        sales.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(cast_to_date("transaction_time"))).alias(
                "recency_days"
            ),
            count_distinct("transaction_id").alias("receipts"),
            F.sum("sales_amount").alias("total_spent"),
        )
    )
    features = {
        "recency": col("recency_days"),
        "frequency": log1p("receipts"),
        "spending": log1p(greatest("total_spent", lit(0))),
    }
    features_df = customers.withColumns(features)
    # k-means requires at least two distinct points.
    if not features_df.agg(
        any_of(F.min(name) < F.max(name) for name in features)
    ).first()[0]:
        return customers.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    return model.transform(features_df).select(*customers.columns, "segment")
