"""Fitted models kept in the shared work folder, so a model is trained once and reused.

A model is stored under a fingerprint of everything its fit depends on: the input files
(path, size and modification time of every file), the learner's class and full parameter map,
and any further settings the caller names (split seed, cleaning rules). Any change to the
data or the settings gives a new fingerprint and a new fit; a fit that stopped half-way leaves
no ``metadata/_SUCCESS`` and is fitted again.
"""

from __future__ import annotations

import hashlib
import json
import threading

from pyspark.sql import SparkSession

from memberlens.session import checkpoint_root


def files_fingerprint(spark: SparkSession, path: str) -> list:
    """(path, length, modification time) of every file under ``path``, sorted."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def fingerprint(estimator, inputs: list, settings: dict | None = None) -> str:
    params = {p.name: repr(v) for p, v in estimator.extractParamMap().items()}
    blob = json.dumps({"learner": type(estimator).__name__, "params": params, "inputs": inputs,
                       "settings": settings or {}}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:32]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def _lock(key: str) -> threading.Lock:
    with _locks_guard:
        return _locks.setdefault(key, threading.Lock())


def fit_or_load(spark: SparkSession, estimator, train, inputs: list, settings: dict | None = None):
    """The stored model for this fingerprint, or a new fit saved for the next caller.

    Concurrent requests for one fingerprint (two grid points with the same settings) fit once:
    the later caller waits and loads the saved model."""
    key = fingerprint(estimator, inputs, settings)
    path = f"{checkpoint_root(spark)}/memberlens/models/{type(estimator).__name__}-{key}"
    model_class = _model_class(estimator)
    with _lock(key):
        if _exists(spark, f"{path}/metadata/_SUCCESS"):
            return model_class.load(path)
        model = estimator.fit(train)
        model.write().overwrite().save(path)
        return model


def _model_class(estimator):
    from pyspark.ml import classification as c
    return {c.DecisionTreeClassifier: c.DecisionTreeClassificationModel,
            c.LogisticRegression: c.LogisticRegressionModel}[type(estimator)]
