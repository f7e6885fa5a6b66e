"""Saving and loading fitted classifiers.

A model is saved with all its fitted stages under one folder.  Saving to an
existing folder fails unless overwriting is asked for, so a published model is
never replaced by accident.  A job loads a model once and reuses it.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel


class ModelLoadError(RuntimeError):
    """Raised when a saved model is missing or unreadable."""


_loaded: dict[tuple[str, str], PipelineModel] = {}
_lock = threading.Lock()


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str, reuse: bool = True) -> PipelineModel:
    """Load a saved pipeline once per path and Spark application; raise ModelLoadError if it cannot be loaded."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else "", path)
    with _lock:
        if reuse and key in _loaded:
            return _loaded[key]
        try:
            model = PipelineModel.load(path)
        except Exception as exc:
            raise ModelLoadError(f"model at {path!r} could not be loaded: {exc}") from exc
        if reuse:
            _loaded[key] = model
        return model
