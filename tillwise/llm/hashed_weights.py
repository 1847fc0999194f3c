"""Save and load a hashed-feature model, so it can be fitted once and applied to many corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillwise.sources.paths import escape_glob
from tillwise.sources.versions import VersionStore


def save_weights(
    spark: SparkSession, path: str, weights: np.ndarray, metadata: dict
) -> None:
    """Publish the nonzero weights as Parquet and the model's small ``metadata`` dict as JSON."""
    store = VersionStore(spark, path)
    indices = np.flatnonzero(weights)
    folder = store.new_folder()
    sparse_weights = pa.table({"place": indices, "weight": weights.ravel()[indices]})
    spark.createDataFrame(sparse_weights).write.parquet(store.locate(folder))
    store.publish({"weights": folder, "shape": weights.shape, "details": metadata})


def load_weights(spark: SparkSession, path: str) -> tuple[np.ndarray, dict]:
    """Load the latest weights and metadata published at ``path``.

    The shape of the weights bounds the amount of data collected to the driver.
    """
    store = VersionStore(spark, path)
    manifest = store.require()
    sparse_weights = spark.read.parquet(
        escape_glob(store.locate(manifest["weights"]))
    ).toArrow()
    values = sparse_weights["weight"].to_numpy()
    weights = np.zeros(manifest["shape"], values.dtype)
    weights.put(sparse_weights["place"].to_numpy(), values)
    return weights, manifest["details"]
