"""Groups of similar rows by k-means over counts: learnt once, saved, and read back to place rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs from different starting points; the one with the closest clusters is kept.
STARTS = 5


def learn_clusters(rows: DataFrame, features: Sequence[str], k: int, path: str) -> None:
    """Learn up to ``k`` groups of ``rows`` and save the model, with its features in their order, at ``path``.

    Features are counts: each is taken as ln(1 + x) and scaled to mean 0 and deviation 1 over all rows.
    Training starts from ``k`` different points and sees each point once, weighted by the rows that have it, so
    its work is bounded by the different profiles and no two groups start in the same place.
    """
    logs = [f"__log_{i}" for i in range(len(features))]
    named = ", ".join(f"ln(1 + `{f}`) AS {log}" for f, log in zip(features, logs))
    stages = [SQLTransformer(statement=f"SELECT *, {named} FROM __THIS__")]
    stages.append(VectorAssembler(inputCols=logs, outputCol="__point"))
    logged = stages[1].transform(stages[0].transform(rows))
    stages.append(StandardScaler(inputCol="__point", outputCol="__scaled", withMean=True, withStd=True).fit(logged))
    points = rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("__weight"))
    points = PipelineModel(stages).transform(points).persist()
    try:
        best = None
        for seed in range(STARTS):
            means = KMeans(
                k=k, featuresCol="__scaled", weightCol="__weight", predictionCol="__cluster", initMode="random", maxIter=300, tol=1e-6, seed=seed
            )
            model = means.fit(points)
            # Fewest groups left without a point first, then the least distance to the groups' means.
            quality = (model.summary.clusterSizes.count(0), model.summary.trainingCost)
            if best is None or quality < best[0]:
                best = quality, model
    finally:
        points.unpersist()
    PipelineModel([*stages, best[1]]).save(path)


def load_clusters(path: str) -> Callable[[DataFrame], DataFrame]:
    """The saved model as a function that adds each row's ``cluster``, from 1 on."""
    model = PipelineModel.load(path)

    def place(rows: DataFrame) -> DataFrame:
        return model.transform(rows).select(*rows.columns, (F.col("__cluster") + 1).alias("cluster"))

    return place
