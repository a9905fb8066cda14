"""Temporary storage for corpus-sized intermediate tables, which must be cleaned up after use."""

from pyspark.sql import DataFrame, SparkSession

from starloom.files import ScratchSpace, materialize
from starloom.session import default_settings

# Default Arrow batches hold up to 64 MB of text, and the JVM and the Python worker each keep several copies.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
# Once a step is materialized, its shuffle files are no longer needed, even after an executor is lost.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchSpace):
    """Stores the steps of one operator under spark.checkpoint.dir, and removes them at the end of the block."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, label)
        self._label = label

    def store(self, df: DataFrame) -> DataFrame:
        with default_settings(
            df.sparkSession, SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            return super().store(df)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that stays readable after the context exits, until the application ends."""
        with default_settings(
            df.sparkSession, SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            return materialize(df, self._label)
