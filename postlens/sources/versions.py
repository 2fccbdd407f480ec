"""Tables that are replaced together: readers see all of the old ones or all of the new ones.

Each version of the tables gets a folder of its own.  When all of them are
complete, one row is added to the list of published versions; until then, and
if the job dies, readers stay with the version before.  Folders of earlier or
unfinished versions aren't read any more and can be deleted at any time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from postlens.sources.stored import store_table

_PUBLISHED = StructType().add("version", "long").add("folder", "string")


def _last_published(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        last = spark.read.schema(_PUBLISHED).parquet(os.path.join(root, "published")).orderBy("version", "folder", ascending=False).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last and (last.version, last.folder)


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Store ``tables`` under ``root`` and make them the current version; returns the path of each."""
    last = _last_published(spark, root)
    folder = f"version-{uuid.uuid4().hex}"
    paths = {name: store_table(df, os.path.join(root, folder, name)) for name, df in tables.items()}
    row = [((last[0] if last else 0) + 1, folder)]
    spark.createDataFrame(row, _PUBLISHED).coalesce(1).write.mode("append").parquet(os.path.join(root, "published"))
    return paths


def current_table(spark: SparkSession, root: str, name: str) -> str:
    """The path of table ``name`` in the current version."""
    last = _last_published(spark, root)
    if last is None:
        raise FileNotFoundError(f"no tables have been published under {root}")
    return os.path.join(root, last[1], name)
