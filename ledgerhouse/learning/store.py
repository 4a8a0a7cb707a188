"""Versioned storage for trained models."""

from __future__ import annotations

import json
import logging
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from ledgerhouse.plans.warehouse import MODELS, Warehouse
from ledgerhouse.sources.files import Location

log = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)


class ModelStore:
    """A directory of immutable model versions, numbered from 1. Each training run adds a version atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._location = Location(spark, path)

    @classmethod
    def of(cls, warehouse: Warehouse, name: str) -> ModelStore:
        """Return the warehouse's store for the named model."""
        return cls(warehouse.spark, warehouse.folder(MODELS, name))

    def versions(self) -> list[int]:
        """Return the saved version numbers in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._location.children()
            if name.endswith(".json")
        )

    def save(self, model: MLWritable | None) -> int:
        """Save a new version and return its number. Pass None to record that there was no training data."""
        version = max(self.versions(), default=0) + 1
        folder = None
        if model is None:
            log.warning(
                "version %d in %s could not be trained: there were no examples",
                version,
                self._location,
            )
        else:
            with self._location.new_folder("model-") as folder:
                model.save(str(self._location / folder))
            log.info("saved version %d in %s", version, self._location)
        self._location.create_file(f"{version}.json", json.dumps({"folder": folder}))
        return version

    def load(
        self, model_class: type[Model], version: int | None = None
    ) -> Model | None:
        """That version, or else the latest. None, with a warning, if it could not be trained; an error if missing."""
        versions = self.versions()
        version = max(versions, default=1) if version is None else version
        if version not in versions:
            raise FileNotFoundError(
                f"{self._location} has no version {version}, only {versions}"
            )
        folder = json.loads((self._location / f"{version}.json").read_text())["folder"]
        if folder is None:
            log.warning(
                "version %d in %s could not be trained", version, self._location
            )
            return None
        return model_class.load(str(self._location / folder))
