"""Save and load models, and resolve the model that scoring jobs should use."""

import hashlib
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from dunlin.errors import InputError
from dunlin.features.predictors import PREDICTORS
from dunlin.models.classifier import Classifier
from dunlin.models.forest import ForestModel
from dunlin.models.logistic import LogisticModel, fit_logistic
from dunlin.models.preprocessing import Preprocessing
from dunlin.models.training import TRAIN, TRAINING_TABLES, labelled_rows
from dunlin.models.trees import TreeModel
from dunlin.sources.store import Release, Store
from dunlin.sources.tables import table_signature
from dunlin.sources.workspace import work_dir

_LINEAR_FIELDS = ("intercepts", "coefficients", "iterations")
_FOREST_FIELDS = ("trees", "levels", "task_rows", "group_trees")
_DEFAULT_MODEL_LOCK = threading.Lock()


def save_model(release: Release, model: Classifier) -> None:
    """Write a model with its version, class order, predictor list and preprocessing."""
    document = {
        "version": model.version,
        "classes": model.classes,
        "predictors": PREDICTORS,
        "inputs": list(model.preprocessing.inputs()),
        "preprocessing": asdict(model.preprocessing),
    }
    if isinstance(model, TreeModel):
        release.artifact("model_trees", model.ensemble.save)
    elif isinstance(model, ForestModel):
        release.replace(model_forest=model.pieces)
        document["forest"] = {name: getattr(model, name) for name in _FOREST_FIELDS}
    else:
        document["linear"] = {name: getattr(model, name) for name in _LINEAR_FIELDS}
    release.document("model", document)


def load_preprocessing(store: Store) -> Preprocessing:
    """Load the preprocessing parameters of the latest model in ``store``."""
    return Preprocessing.from_document(store.document("model")["preprocessing"])


def load_model(store: Store) -> Classifier:
    """Load the latest model in ``store``."""
    document = store.document("model")
    if unknown := sorted(set(document["predictors"]) - set(PREDICTORS)):
        raise InputError(
            f"The saved model needs predictors that are not computed here: {', '.join(unknown)}"
        )
    base_args = (
        document["version"],
        tuple(document["classes"]),
        Preprocessing.from_document(document["preprocessing"]),
    )
    if "linear" in document:
        return LogisticModel(*base_args, **document["linear"])
    if "forest" in document:
        return ForestModel(*base_args, store.read("model_forest"), **document["forest"])
    return TreeModel(*base_args, PipelineModel.load(store.path("model_trees")))


def get_production_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Classifier:
    """Load the model saved at ``model_dir``.

    If ``model_dir`` is not set, fall back to a logistic model trained on the tables at ``data_dir``. It is fitted and
    cached the first time the application needs it.
    """
    if model_dir:
        return load_model(Store(spark, model_dir))
    return get_default_model(
        spark,
        data_dir,
        lambda: fit_logistic(labelled_rows(spark, data_dir).filter(TRAIN)),
    )


def get_default_model(
    spark: SparkSession, data_dir: str, provide: Callable[[], Classifier]
) -> Classifier:
    """Return the application's cached model for the current training tables, calling ``provide`` on a cache miss."""
    with application_store(spark, data_dir) as store:
        if "model" not in store:
            with store.release() as release:
                save_model(release, provide())
    return load_model(store)


@contextmanager
def application_store(spark: SparkSession, data_dir: str) -> Iterator[Store]:
    """Yield the application's store of fitted artifacts for the current training tables, under a thread lock."""
    signatures = " ".join(
        table_signature(spark, data_dir, name) for name in TRAINING_TABLES
    )
    with _DEFAULT_MODEL_LOCK:
        yield Store(
            spark,
            f"{work_dir(spark)}/model-{hashlib.sha256(signatures.encode()).hexdigest()[:16]}",
        )
