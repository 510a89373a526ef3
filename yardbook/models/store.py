"""Versioned model storage. Each save creates a numbered subdirectory, so no version is ever overwritten."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from yardbook.errors import MissingInputError
from yardbook.sources.files import Folder

_SUCCESS_MARKER = "_SUCCESS"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save the model as a new version and return its path, which can be passed to `PipelineModel.load`."""
    version_path = f"{path}/{max(_versions(spark, path), default=0) + 1}"
    model.save(version_path)
    Folder(spark, version_path).create_text(_SUCCESS_MARKER, "")
    return version_path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version, skipping incomplete saves that have no success marker."""
    for version in sorted(_versions(spark, path), reverse=True):
        if Folder(spark, f"{path}/{version}").has(_SUCCESS_MARKER):
            return PipelineModel.load(f"{path}/{version}")
    raise MissingInputError(f"no model is saved at {path}")


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name) for name in Folder(spark, path).names() if name.isdigit()]
