"""Regression forests and least squares on MLlib.

The forests consider every feature at each split and draw bootstrap samples,
like common single-machine defaults; depth and binning are explicit parameters
because MLlib caps depth at 30 and bins continuous features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from welldeck.operators.partitioning import bound_task_rows, ensure_parallelism
from welldeck.sources import versions

FOREST_MAX_DEPTH = 8
FOREST_MAX_BINS = 64


def _size_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def tree_memory_mb(spark: SparkSession) -> int:
    """Per-task budget for split statistics: a quarter of an executor's heap share per core.

    Every concurrently running task holds one statistics buffer while trees grow,
    so the budget divides executor memory by its cores, leaving room for the rest.
    """
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap_mb = int(spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2**20)
        cores = spark.sparkContext.defaultParallelism
    else:
        heap_mb = _size_mb(conf.get("spark.executor.memory", "1g"))
        cores = int(conf.get("spark.executor.cores", "1"))
    return max(16, min(256, heap_mb // max(cores, 1) // 4))


def forest_pipeline(features: list[str], label: str, trees: int, seed: int = 42,
                    prediction: str = "prediction", max_depth: int = FOREST_MAX_DEPTH,
                    max_bins: int = FOREST_MAX_BINS, memory_mb: int = 256) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol=prediction,
                                   numTrees=trees, featureSubsetStrategy="all", bootstrap=True,
                                   subsamplingRate=1.0, maxDepth=max_depth, maxBins=max_bins,
                                   minInstancesPerNode=1, cacheNodeIds=True,
                                   maxMemoryInMB=memory_mb, seed=seed)
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, features: list[str], label: str, trees: int, seed: int = 42,
               prediction: str = "prediction", **params) -> PipelineModel:
    params.setdefault("memory_mb", tree_memory_mb(train.sparkSession))
    return forest_pipeline(features, label, trees, seed, prediction, **params).fit(bound_task_rows(train))


def fit_linear(train: DataFrame, features: list[str], label: str,
               prediction: str = "prediction") -> PipelineModel:
    """Ordinary least squares with intercept and no penalty (normal equations, exact)."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error")
    ols = LinearRegression(featuresCol="_features", labelCol=label, predictionCol=prediction,
                           solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                           standardization=False)
    return Pipeline(stages=[assembler, ols]).fit(ensure_parallelism(train))


def linear_terms(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    ols = model.stages[-1]
    return [("intercept", float(ols.intercept))] + [
        (f, float(c)) for f, c in zip(features, ols.coefficients.toArray())]


def save(model: PipelineModel, path: str) -> None:
    """Save as a new committed version under ``path``."""
    spark = _session()
    folder = versions.new_version(spark, path)
    model.write().save(folder)
    versions.commit(spark, folder)


def load(path: str) -> PipelineModel:
    """The newest committed version saved under ``path``."""
    return PipelineModel.load(versions.latest(_session(), path))


def _session() -> SparkSession:
    """The running session, also from driver threads other than the one that made it."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Model output without the assembled feature vector."""
    out = model.transform(df)
    return out.drop(*[c for c in out.columns if c.startswith("_features") or c.startswith("_enc")])
