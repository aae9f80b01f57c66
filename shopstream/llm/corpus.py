"""Readers and small helpers the corpus jobs share."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """One corpus table, reduced to ``columns`` so nothing else is scanned."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def rename_free(df: DataFrame, wanted: str) -> str:
    """A column name starting with ``wanted`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name += "_"
    return name


def shared_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the file system that Spark takes it for."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
    uri = hadoop.Path(folder).makeQualified(default, hadoop.Path("/")).toString()
    return uri.replace("file:/", "file:///") if re.match("file:/[^/]", uri) else uri


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """A value that a Python worker makes once and keeps for its later tasks."""
    kept = vars(sys.modules.setdefault("_shopstream_worker", ModuleType("_shopstream_worker")))
    if name not in kept:
        kept[name] = make()
    return kept[name]
