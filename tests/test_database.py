"""New rows of a growing table as a stream, with made-up rows in place of a database."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import pytest
from pyspark.sql import types as T

from profileflow.sources.database import SqlRows, id_ranges
from profileflow.streaming.capture import capture_database, captured_records

SCHEMA = T.StructType().add("id", T.LongType()).add("name", T.StringType())


@dataclass(frozen=True)
class FileRows:
    """Rows made up for the test: ids stand in a file, one to a line, and give the names."""

    path: str
    schema = SCHEMA
    key = "id"

    def _ids(self):
        with open(self.path) as lines:
            return sorted(map(int, lines))

    def bounds(self, after):
        ids = [i for i in self._ids() if after is None or i > after]
        return (ids[0], ids[-1]) if ids else None

    def between(self, first, last):
        return iter([(i, None if i % 5 == 0 else f"é{i}") for i in self._ids() if first <= i <= last])


def _insert(path, ids):
    with open(path, "a") as lines:
        lines.writelines(f"{i}\n" for i in ids)


def test_each_row_once_over_polls_and_restarts(spark, tmp_path):
    users, idle, folder = (str(tmp_path / n) for n in ("users", "idle", "capture"))
    _insert(users, [0, 3, 4, 1000])
    _insert(idle, [])
    tables = {"users": FileRows(users), "idle": FileRows(idle), "secret": FileRows(users)}
    for new in ([], [1001, 1002], [], [5000]):
        _insert(users, new)
        capture_database(spark, tables, ["users", "idle"], folder)
    rows = captured_records(spark, folder, "sqlite-users").collect()
    assert sorted(r.id for r in rows) == [0, 3, 4, 1000, 1001, 1002, 5000]
    assert {r.id: json.loads(r.value)["payload"] for r in rows}[1000] == {"id": 1000, "name": None}
    assert sorted(os.listdir(os.path.join(folder, "topics"))) == ["sqlite-idle", "sqlite-users"]


def test_ranges_hold_every_id_once():
    for first, last, most in [(0, 0, 8), (-3, 20, 8), (5, 12, 8), (1, 10**12, 3)]:
        ranges = id_ranges(first, last, most)
        assert len(ranges) <= most and (ranges[0].first, ranges[-1].last) == (first, last)
        assert all(a.last + 1 == b.first for a, b in zip(ranges, ranges[1:]))


class Cursor:
    """Made up for the test: remembers the query and gives fixed rows."""

    def __init__(self, log, rows):
        self.log, self.rows = log, rows

    def execute(self, query, values):
        self.log.append((query, values))

    def fetchmany(self, _):
        rows, self.rows = self.rows, []
        return rows


class Connection(Cursor):
    def cursor(self):
        return self

    def close(self):
        self.log.append("closed")


@pytest.mark.parametrize("after, where", [(None, ""), (7, " WHERE id > ?")])
def test_queries_sent_to_a_database(after, where):
    log = []
    assert SqlRows(lambda: Connection(log, [(8, 9)]), "users", SCHEMA).bounds(after) == (8, 9)
    assert SqlRows(lambda: Connection(log, [(None, None)]), "users", SCHEMA).bounds(after) is None
    assert list(SqlRows(lambda: Connection(log, [[8, "a"]]), "users", SCHEMA).between(8, 9)) == [(8, "a")]
    assert log[0] == (f"SELECT min(id), max(id) FROM users{where}", () if after is None else (7,))
    assert log[-2:] == [("SELECT id, name FROM users WHERE id >= ? AND id <= ? ORDER BY id", (8, 9)), "closed"]
