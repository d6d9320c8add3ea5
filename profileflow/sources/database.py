"""A growing database table as a stream of its new rows.

Spark reads database tables once, not as streams. This source polls for the greatest id
instead: a micro-batch is the range of ids that came since the last one, divided among
tasks. Ranges are kept in the query's checkpoint, so a restart resumes after the last
one, and a range that has to be read again gives the same rows. That holds for tables
that are only inserted into, in the order of their ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class KeyedRows(Protocol):
    """What the stream needs of a table. Objects travel to the tasks, so they must be picklable."""

    schema: T.StructType
    key: str

    def bounds(self, after: int | None) -> tuple[int, int] | None:
        """Smallest and greatest id above ``after``, or of all rows; None if there is none."""

    def between(self, first: int, last: int) -> Iterator[tuple]:
        """The rows with ids from ``first`` to ``last``, in ascending order, columns as in ``schema``."""


@dataclass(frozen=True)
class SqlRows:
    """A table behind a Python database driver: ``connect`` opens a connection (DB-API 2.0)."""

    connect: Callable[[], Any]
    table: str
    schema: T.StructType
    key: str = "id"
    mark: str = "?"

    def _rows(self, query: str, values: tuple) -> Iterator[tuple]:
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(query, values)
            while rows := cursor.fetchmany(1000):
                yield from map(tuple, rows)
        finally:
            connection.close()

    def bounds(self, after: int | None) -> tuple[int, int] | None:
        where = "" if after is None else f" WHERE {self.key} > {self.mark}"
        found = next(self._rows(f"SELECT min({self.key}), max({self.key}) FROM {self.table}{where}",
                                () if after is None else (after,)))
        return None if found[0] is None else found

    def between(self, first: int, last: int) -> Iterator[tuple]:
        columns = ", ".join(self.schema.fieldNames())
        return self._rows(f"SELECT {columns} FROM {self.table} WHERE {self.key} >= {self.mark} "
                          f"AND {self.key} <= {self.mark} ORDER BY {self.key}", (first, last))


@dataclass
class Range(InputPartition):
    """Ids from ``first`` to ``last`` for one task."""

    first: int
    last: int


def id_ranges(first: int, last: int, most: int) -> list[Range]:
    """At most ``most`` ranges of equal width that hold all ids from ``first`` to ``last``."""
    width = -(-(last - first + 1) // most)
    return [Range(at, min(last, at + width - 1)) for at in range(first, last + 1, width)]


def new_rows(spark: SparkSession, rows: KeyedRows, tasks: int = 8) -> DataFrame:
    """The rows of a table as a stream; each poll brings those above the greatest id so far."""

    class Reader(DataSourceStreamReader):
        last = None

        def initialOffset(self) -> dict:
            return {"last": None}

        def latestOffset(self) -> dict:
            found = rows.bounds(self.last)
            if found:
                self.last = found[1]
            return {"last": self.last}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            self.last = end["last"]
            if end["last"] is None or start["last"] == end["last"]:
                return []
            found = rows.bounds(start["last"])
            return id_ranges(found[0], end["last"], tasks) if found else []

        def read(self, partition: Range) -> Iterator[tuple]:
            return rows.between(partition.first, partition.last)

    class Table(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> T.StructType:
            return rows.schema

        def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
            return Reader()

    name = f"new_rows_{uuid.uuid4().hex}"
    spark.dataSource.register(Table)
    return spark.readStream.format(name).load()
