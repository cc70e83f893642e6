"""Working tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tenurelens.session import work_path

# The folders of this process's working tables, and the tables made since each open `settled` began.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SINCE: list[list[DataFrame]] = []


def stored(df: DataFrame, *more: DataFrame) -> DataFrame:
    """Write `df` to a fresh folder under the session's shared folder and read it back.

    Further tables with the same columns are added one after another.
    """
    path = work_path(df.sparkSession, "working", uuid.uuid4().hex)
    for part in (df, *more):
        part.write.mode("append").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    if _SINCE:
        _SINCE[-1].append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of working tables that nothing needs any more; other tables are left alone."""
    for table in tables:
        folder = _FOLDERS.pop(table, None)
        if folder is not None:
            context = table.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def settled(make: Callable[[], DataFrame]) -> DataFrame:
    """Store what `make` returns, then delete the working tables that were made for it."""
    _SINCE.append([])
    try:
        result = make()
    finally:
        used = _SINCE.pop()
    table = stored(result)
    discard(*used)
    return table
