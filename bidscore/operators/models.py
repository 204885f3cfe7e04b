"""Click models: pipeline construction, fitting, scoring, saving and loading.

A model is a ``PipelineModel``: the feature stages followed by a random forest
or a logistic regression. Fitting reads the raw model columns plus a numeric
``label_class``; scoring reads only the raw columns, so no label is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore import schema, versions
from bidscore.operators.features import feature_stages
from bidscore.operators.layout import by_request
from bidscore.storage import checkpoint_root

LABEL_CLASS = "label_class"
WEIGHT_COL = "classWeightCol"


@dataclass(frozen=True)
class ForestParams:
    impurity: str = "entropy"
    max_depth: int = 10
    num_trees: int = 50
    max_bins: int = 110
    seed: int = 42
    feature_subset: str = "auto"
    weighted: bool = False
    # Histogram memory per task and node-id caching: node ids are cached, so
    # rows do not re-walk the trees on every pass over the data.
    max_memory_mb: int = 256
    cache_node_ids: bool = True

    def text(self) -> str:
        return (f"impurity={self.impurity},maxDepth={self.max_depth},numTrees={self.num_trees},"
                f"maxBins={self.max_bins}")


@dataclass(frozen=True)
class LogisticParams:
    max_iter: int = 30
    reg_param: float = 0.0
    threshold: float = 0.55
    standardization: bool = True
    fit_intercept: bool = True
    tol: float = 1e-6

    def text(self) -> str:
        return f"maxIter={self.max_iter},regParam={float(self.reg_param)!r},threshold={float(self.threshold)!r}"


@dataclass(frozen=True)
class FeatureSpec:
    slots: Sequence[str] = field(default_factory=lambda: list(schema.FEATURE_SLOTS))
    exchanges: Sequence[str] = field(default_factory=lambda: list(schema.KNOWN_EXCHANGES))
    media: Sequence[str] = field(default_factory=lambda: list(schema.KNOWN_MEDIA))
    square_code: int = 0

    def stages(self) -> list:
        return feature_stages(self.slots, self.exchanges, self.media, self.square_code)


def forest_estimator(p: ForestParams) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL_CLASS,
        impurity=p.impurity,
        maxDepth=p.max_depth,
        numTrees=p.num_trees,
        maxBins=p.max_bins,
        featureSubsetStrategy=p.feature_subset,
        seed=p.seed,
        maxMemoryInMB=p.max_memory_mb,
        cacheNodeIds=p.cache_node_ids,
    )
    if p.weighted:
        rf.setWeightCol(WEIGHT_COL)
    return rf


def logistic_estimator(p: LogisticParams, weighted: bool = True) -> LogisticRegression:
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=LABEL_CLASS,
        family="binomial",
        maxIter=p.max_iter,
        regParam=p.reg_param,
        threshold=p.threshold,
        standardization=p.standardization,
        fitIntercept=p.fit_intercept,
        tol=p.tol,
    )
    if weighted:
        lr.setWeightCol(WEIGHT_COL)
    return lr


def training_frame(labelled: DataFrame) -> DataFrame:
    """Add the numeric label the estimators read; null labels are dropped."""
    return labelled.where(F.col("label").isNotNull()).withColumn(LABEL_CLASS, F.col("label").cast("double"))


def fit_encoder(train: DataFrame, features: FeatureSpec | None = None) -> PipelineModel:
    """The fitted feature stages: raw request columns to a vector, with the means of ``train`` for missing values."""
    imputer, encode, assemble = (features or FeatureSpec()).stages()
    return PipelineModel(stages=[imputer.fit(train), encode, assemble])


def feature_rows(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    """request_id, the feature vector, the label and the weight, if there is one, of each row."""
    weight = [WEIGHT_COL] if WEIGHT_COL in rows.columns else []
    return encoder.transform(rows).select("request_id", "features", LABEL_CLASS, *weight)


def fit_vectors(vectors: DataFrame, estimator, partitions: int | None = None):
    """Fit ``estimator`` on feature rows, which are dealt out by request id and cached for its passes."""
    checkpoint_root(vectors.sparkSession)
    data = by_request(vectors, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit(train: DataFrame, estimator, features: FeatureSpec | None = None,
        partitions: int | None = None) -> PipelineModel:
    """Fit feature stages and the estimator on ``train`` (raw columns + label_class).

    The encoder is fitted first; features are then assembled once and only the
    (features, label, weight) rows are cached for the estimator's passes, so
    the cleaning expressions are not re-evaluated on every training pass. The
    result is one ``PipelineModel``: imputer, SQL encoders, assembler, model.
    ``partitions`` is how many tasks share the training rows; it defaults to the
    session's number of shuffle partitions.
    """
    encoder = fit_encoder(train, features)
    return PipelineModel(stages=[*encoder.stages, fit_vectors(feature_rows(encoder, train), estimator, partitions)])


def click_probability(model_output: DataFrame) -> DataFrame:
    """Replace the probability vector with the click probability (class 1)."""
    return model_output.withColumn("probability", vector_to_array("probability").getItem(1))


def score(model: PipelineModel, requests: DataFrame, threshold: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """request_id, click probability and the class predicted at ``threshold``
    (click when probability > threshold), plus any ``keep`` columns."""
    out = click_probability(model.transform(requests))
    return out.select(
        "request_id",
        *keep,
        "probability",
        F.when(F.col("probability") > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def model_path(models_root: str, name: str) -> str:
    if not name or "/" in name or name in (".", ".."):
        raise ValueError(f"invalid model name {name!r}")
    return f"{models_root.rstrip('/')}/{name}"


def save(model: PipelineModel, models_root: str, name: str) -> str:
    """Save a model under ``name``. An earlier model of that name can be loaded until the new one is complete."""
    folder = model_path(models_root, name)
    path = versions.new_version(folder)
    model.save(path)
    versions.publish(SparkSession.active(), folder, path)
    return path


def load_if_saved(models_root: str, name: str) -> PipelineModel | None:
    """The saved model of that name, or None where nothing is saved. A damaged model raises."""
    path = versions.published(SparkSession.active(), model_path(models_root, name))
    return PipelineModel.load(path) if path else None


def load(models_root: str, name: str) -> PipelineModel:
    model = load_if_saved(models_root, name)
    if model is None:
        raise FileNotFoundError(f"no model is saved as {model_path(models_root, name)}")
    return model


def classifier(model: PipelineModel):
    return model.stages[-1]
