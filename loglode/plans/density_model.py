"""Train a DBSCAN model on a table of raw readings and save it for later prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector
from loglode.operators.clustering.dbscan import DbscanModel, DbscanSettings, dbscan
from loglode.session import run_concurrently
from loglode.sources.files import require_absent


def train_density_model(
    readings: DataFrame, dims: int, settings: DbscanSettings, path: str
) -> DbscanModel:
    """Cluster the readings whose ``coords`` have ``dims`` finite values and save the model to a new folder.

    Invalid rows are written to the ``rejected`` subfolder. Use ``DbscanModel.load`` to reload the model.
    """
    require_absent(readings.sparkSession, path)
    is_valid = is_finite_vector(F.col("coords"), dims)
    model = dbscan(readings.where(is_valid), settings)
    run_concurrently(
        readings.sparkSession,
        lambda: model.save(path),
        lambda: readings.where(~is_valid).write.parquet(f"{path}/rejected"),
    )
    return model
