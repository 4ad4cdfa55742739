"""Fault injection helpers that simulate a crash at a specific point in a job."""

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cambist.sources.files import FileSystem

_RENAME_FAILURE_MESSAGE = "stopped on purpose at a rename"
_BATCH_FAILURE_MESSAGE = "stopped on purpose after a batch"

Job = Callable[[], object]


class InjectedFailure(Exception):
    pass


def run_with_rename_failure(job: Job, at_rename: int) -> bool:
    """Allow ``at_rename`` renames, fail the next one, and return whether the failure was triggered.

    All writes are committed by rename, so varying ``at_rename`` covers every state a crash can leave.
    """
    original_move = FileSystem.move
    call_counter = count()

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if next(call_counter) == at_rename:
            raise InjectedFailure(_RENAME_FAILURE_MESSAGE)
        original_move(fs, source, target)

    with patch.object(FileSystem, "move", move_or_fail):
        return _fails_with(_RENAME_FAILURE_MESSAGE, job)


def run_without_committing(job: Job) -> None:
    """Process a full micro-batch, then fail before Spark commits it so that the next run replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_then_fail(*args) -> None:
            process_batch(*args)
            raise InjectedFailure(_BATCH_FAILURE_MESSAGE)

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_failure):
        _fails_with(_BATCH_FAILURE_MESSAGE, job)


def _fails_with(message: str, job: Job) -> bool:
    try:
        job()
    except (InjectedFailure, StreamingQueryException) as error:
        if message not in str(error):
            raise
        return True
    return False
