"""Versioned model storage: one directory per version, published atomically."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from gristline.plans.bounds import literal_table
from gristline.sources.commits import CommitFolder

_ARRAYS_SCHEMA = (
    "name string, shape array<int>, numbers array<double>, texts array<string>"
)


class ModelNotFoundError(FileNotFoundError):
    """Raised when the requested model version has not been published."""


@dataclass(frozen=True)
class ModelStore:
    """A store for the versions of one model under `root`."""

    spark: SparkSession
    root: str

    def publish(self, version: str, save: Callable[[str], None]) -> None:
        """Call `save` with a new path and commit the output as `version`. Other versions are unaffected."""
        self._folder(version).commit(lambda path: save(f"{path}/model"), is_full=True)

    def has(self, version: str) -> bool:
        """Return whether a model has been committed under `version`."""
        return bool(self._folder(version).current())

    def path(self, version: str) -> str:
        """Return the path to load `version` from."""
        commits = self._folder(version).current()
        if not commits:
            raise ModelNotFoundError(
                f"No model of version {version} is published in {self.root}. Train it first."
            )
        return f"{commits[-1].path}/model"

    def _folder(self, version: str) -> CommitFolder:
        if not re.fullmatch(r"\w[\w.-]*", version):
            raise ValueError(
                f"A version is made of letters, digits, dots and dashes, unlike {version!r}."
            )
        return CommitFolder(self.spark, f"{self.root}/{version}")


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Save a model's named numeric or string arrays to Parquet, one row per array."""
    rows = [
        (
            (name, array.shape, None, array.ravel().tolist())
            if array.dtype.kind in "UO"
            else (name, array.shape, array.ravel().astype(float), None)
        )
        for name, array in arrays.items()
    ]
    literal_table(spark, rows, _ARRAYS_SCHEMA).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`."""
    arrays_pdf = spark.read.schema(_ARRAYS_SCHEMA).parquet(path).toArrow().to_pandas()
    return {
        name: np.array(texts if numbers is None else numbers).reshape(shape)
        for name, shape, numbers, texts in arrays_pdf.itertuples(index=False)
    }
