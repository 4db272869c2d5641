"""Where definitions come from: recorded replies or a live source.

A fetcher turns candidate rows `(db, object, object_type, ...)` into the same
rows with `ddl_output` and `error_message` for a given pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame

from ddlharvest.operators.definitions import attach_definitions, fetch_remote, replies_for


class Fetcher(Protocol):
    def fetch(self, candidates: DataFrame, pass_number: int) -> DataFrame: ...


@dataclass(frozen=True)
class RecordedReplies:
    """Answers from a table of the source's recorded replies, joined in Spark."""

    replies: DataFrame

    def fetch(self, candidates: DataFrame, pass_number: int) -> DataFrame:
        return attach_definitions(candidates, replies_for(candidates, self.replies), pass_number)


@dataclass(frozen=True)
class LiveSource:
    """Answers from a live source through a picklable DB-API connection factory.

    `partitions` bounds the number of connections open at once.
    """

    connect: Callable[[], Any]
    partitions: int | None = None
    keywords: dict[str, str] | None = None

    def fetch(self, candidates: DataFrame, pass_number: int) -> DataFrame:
        return fetch_remote(candidates, self.connect, self.partitions, self.keywords)
