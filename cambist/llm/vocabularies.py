"""Helpers for locating tokenizer files and broadcasting them to executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

MAX_FILE_BYTES = 256 * 2**20

Loaded = TypeVar("Loaded")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class SharedVocabulary(Generic[Loaded]):
    """A vocabulary file that is size-checked, broadcast, and loaded once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], Loaded]
    ):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than {MAX_FILE_BYTES} bytes, which no vocabulary should be."
            )
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )
        self._load = loader

    def get(self) -> Loaded:
        """Return the loaded tokenizer, cached in the worker's copy of the broadcast so later tasks reuse it."""
        cache = self._shared.value
        if "loaded" not in cache:
            cache["loaded"] = self._load(cache["content"])
        return cache["loaded"]
