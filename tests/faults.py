"""Fault injection helpers for testing write failures."""

from collections.abc import Container, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.sources.filesystem import Folder


class InjectedFailure(Exception):
    """A failure injected by a test."""


@contextmanager
def crashing_before_commit(
    table: str, attempts: Container[int] = (1,)
) -> Iterator[list[str]]:
    """Fail the given commit attempts (1-based) on `table` after their data files are written.

    Yields the list of all attempted commits.
    """
    original_put, attempted_commits = Folder.put, []

    def faulty_put(folder: Folder, marker: str, text: str) -> None:
        if folder.root.endswith(f"/{table}"):
            attempted_commits.append(marker)
            if len(attempted_commits) in attempts:
                raise InjectedFailure(f"staged crash in {table}")
        original_put(folder, marker, text)

    with patch.object(Folder, "put", faulty_put):
        yield attempted_commits


@contextmanager
def failing_moves(*origins: str) -> Iterator[None]:
    """Fail every move whose source path starts with one of the given prefixes."""
    original_move = Folder.move

    def faulty_move(folder: Folder, source: str, target: str) -> None:
        if source.startswith(origins):
            raise InjectedFailure(f"staged crash while moving {source}")
        original_move(folder, source, target)

    with patch.object(Folder, "move", faulty_move):
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    return df.filter(
        F.isnull(F.assert_true(F.spark_partition_id() < 0, "staged task failure"))
    )
