"""Result tables that several jobs append to, one run at a time.

A folder of results holds one sub-folder per run, and in it a folder per table::

    results/2026-11-01/matched       results/live-<query>-00000012/matched
    results/2026-11-01/unmatched     results/live-<query>-00000012/unmatched

A run writes its tables to a draft and shows them by renaming the draft: the
run's folder is the one record that it is complete. Readers therefore see all
tables of a run or none, wherever it was stopped. A run whose folder is there
has been stored and is not stored again. Any Parquet reader gets a whole
table, in exactly its declared columns, from ``<results>/*/<table>``.

The file system must rename folders atomically, as it must for streaming
checkpoints. Drafts of runs that broke off stay below ``_drafts``.
"""

from __future__ import annotations

import logging
import re
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.common import observed
from .tables import read_if_stored

log = logging.getLogger(__name__)

RESULT_TABLES = {"matched": (S.MATCHED, S.MATCHED_REQUIRED), "unmatched": (S.UNMATCHED, S.UNMATCHED_REQUIRED)}


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the table's columns, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_of(out_dir: str, name: str) -> str:
    """The location that gives table ``name`` of all complete runs below ``out_dir``."""
    return f"{out_dir.rstrip('/')}/*/{name}"


def read_results(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The matched or unmatched table below ``out_dir``; no rows before the first run."""
    return read_if_stored(spark, table_of(out_dir, name), RESULT_TABLES[name][0])


class Run:
    """What one run of a job stores; ``publish`` shows all of it at once."""

    def __init__(self, spark: SparkSession, out_dir: str, run_id: str):
        if not out_dir:
            raise ValueError("no output location given")
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id or ""):
            raise ValueError(f"a run needs a name of letters, digits, dots and dashes, not {run_id!r}")
        self.spark, self.location = spark, f"{out_dir.rstrip('/')}/{run_id}"
        self._draft = f"{out_dir.rstrip('/')}/_drafts/{run_id}-{uuid.uuid4().hex}"

    def _path(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    @property
    def stored(self) -> bool:
        path, files = self._path(self.location)
        return files.exists(path)

    def write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table of this run and read it back, for tables that follow from it."""
        path = f"{self._draft}/{name}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_result(self, name: str, rows: DataFrame) -> None:
        """Write this run's part of a result table in its declared columns.

        Rows without a required column are refused before writing: they are
        counted in the same pass and, if there are any, kept in the run's table
        ``refused_<name>``.
        """
        schema, required = RESULT_TABLES[name]
        rows = conform(rows, schema)
        complete = reduce(and_, (F.col(c).isNotNull() for c in required))
        seen = Observation()
        self.write(name, rows.observe(seen, F.count_if(~complete).alias("refused")).where(complete))
        refused = observed(seen, refused=0)["refused"]
        if refused:
            log.warning("refused %d rows without %s for %s", refused, ", ".join(required), self.location)
            self.write(f"refused_{name}", rows.where(~complete))

    def publish(self) -> None:
        """Show every table written, in one step."""
        source, files = self._path(self._draft)
        target, _ = self._path(self.location)
        if files.exists(target) or not files.rename(source, target):
            raise FileExistsError(f"could not store the run at {self.location}")
