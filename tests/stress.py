"""Putting small inputs through what large ones meet: other plans, and stops at bad moments."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import SparkSession

from tillbook.models.books import Books
from tillbook.operators import joins, key_filter, sizing
from tillbook.sources.files import Folder


class Stopped(Exception):
    """Stands for the loss of the machine that runs a job."""


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """No table fits a broadcast, a few rows make a key hot, and Bloom filters let many wrong keys pass."""
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(sizing, "LOOKUP_TABLE_LIMIT_BYTES", -1),
        patch.multiple(joins, ROWS_PER_SLICE=10, GAUGE_EVERY=3),
        patch.multiple(key_filter, LISTED_UP_TO_BYTES=-1, BLOOM_WORDS=16),
    ):
        yield


@contextmanager
def stopping_at(path_part: str, times: int = 1) -> Iterator[None]:
    """The first `times` writes to a path that contains `path_part` stop just before they would count."""
    add = Folder.add
    stops = [Stopped(path_part) for _ in range(times)]

    def add_or_stop(folder, name, write):
        def write_and_stop(draft):
            write(draft)
            raise stops.pop()

        add(
            folder,
            name,
            write_and_stop if stops and path_part in f"{folder.path}/{name}" else write,
        )

    with patch.object(Folder, "add", add_or_stop):
        yield
    assert not stops, f"Too few writes to {path_part}"


@contextmanager
def recording_derived_ids() -> Iterator[list[set[str]]]:
    """The ids of the transactions in each set of narrowed books that the block asks for."""
    around, derived = Books.around, []

    def around_and_record(books, ids):
        narrowed = around(books, ids)
        derived.append(
            {row.transaction_id for row in narrowed.stg_transactions.collect()}
        )
        return narrowed

    with patch.object(Books, "around", around_and_record):
        yield derived


@contextmanager
def recording_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Once the block has ended, the number of rows that each of its stages wrote to a shuffle."""
    context = spark.sparkContext
    tag = uuid4().hex
    shuffled = []
    context.addJobTag(tag)
    try:
        yield shuffled
    finally:
        context.removeJobTag(tag)
    scala = context._jsc.sc()
    scala.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo, scala.statusTracker().getJobIdsForTag(tag)
    )
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if context.statusTracker().getStageInfo(stage)
    }
    shuffled += [
        scala.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    ]
