"""An append-only keyed table where the latest committed run wins, per key.

Each run writes its rows under ``<path>/rows/run=<id>`` together with one
marker row for every key it touched, so a key whose rows disappeared is
cleared as well; then it appends ``<id>`` to the run manifest
``<path>/runs``.  Readers only see runs in the manifest, so a run that stops
halfway leaves the table exactly as it was, and rerunning it with the same
inputs writes the same rows again.  The current table is, per key, the
rows of the latest committed run that touched the key.

This gives upserts and deletes by key on plain Parquet; a table format with
MERGE (Delta Lake, Apache Iceberg) does the same on clusters that have one.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "_marker"
_RUN = "run"


def _missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


class RunManifest:
    """The list of committed runs shared by the stores of one state folder."""

    SCHEMA = T.StructType([T.StructField(_RUN, T.LongType()), T.StructField("note", T.StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @staticmethod
    def new_run() -> int:
        return time.time_ns()

    def committed(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if _missing(err):
                return self.spark.createDataFrame([], self.SCHEMA)
            raise

    def runs(self) -> list[int]:
        """The numbers of the committed runs."""
        return [row[0] for row in self.committed().select(_RUN).distinct().collect()]

    def commit(self, run: int, note: str = "") -> None:
        """Make every row written under ``run`` visible at once."""
        (self.spark.createDataFrame([(run, note)], self.SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path))


class KeyedStore:
    """Rows keyed by ``keys``; ``write`` replaces every touched key, ``current`` reads the result."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 manifest: RunManifest):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.manifest = manifest

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    def write(self, rows: DataFrame, touched: DataFrame, run: int) -> None:
        """Stage rows replacing every key in ``touched``; visible once ``run`` is committed.

        ``rows`` must only hold touched keys.  Writing the same run again
        replaces what an earlier, stopped attempt left.
        """
        cols = [f.name for f in self.schema.fields]
        data = rows.select(*cols).withColumn(_MARKER, F.lit(False))
        markers = touched.select(*self.keys).distinct()
        for f in self.schema.fields:
            if f.name not in self.keys:
                markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
        markers = markers.select(*cols).withColumn(_MARKER, F.lit(True))
        (data.unionByName(markers).write.mode("overwrite")
         .parquet(f"{self.rows_path}/{_RUN}={run}"))

    def _stored(self, runs: list[int]) -> DataFrame:
        """Rows and markers of some runs; the folders of other runs are not read."""
        fields = self.schema.fields + [T.StructField(_MARKER, T.BooleanType()), T.StructField(_RUN, T.LongType())]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.rows_path).where(F.col(_RUN).isin(runs))

    def history(self) -> DataFrame:
        """The rows of all committed runs, also those that a later run replaced."""
        runs = self.manifest.runs()
        if not runs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._stored(runs).where(~F.col(_MARKER)).select(*[f.name for f in self.schema.fields])

    def current(self, staged: int | None = None) -> DataFrame:
        """Per key, the rows of the latest committed run that touched it (markers removed).

        With ``staged``, as if that run were committed too.  Nothing replaces the
        rows of the last run, so only older ones are compared with the markers.
        """
        runs = sorted({*self.manifest.runs(), *([] if staged is None else [staged])})
        if not runs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        columns = [f.name for f in self.schema.fields]
        rows = self._stored(runs[-1:]).where(~F.col(_MARKER)).select(*columns)
        if len(runs) > 1:
            latest = self._stored(runs).where(_MARKER).groupBy(*self.keys).agg(F.max(_RUN).alias(_RUN))
            older = self._stored(runs[:-1]).where(~F.col(_MARKER)).join(latest, self.keys + [_RUN], "left_semi")
            rows = rows.unionByName(older.select(*columns))
        return rows
