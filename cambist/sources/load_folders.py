"""Load partitions named ``day=yyyyMMdd``, one per load, that are overwritten atomically.

New loads are written under ``_staging``. Renaming that directory into ``_pending`` commits them; they
are then moved into place one by one. Readers prefer a pending load to the one it replaces, and the
next writer completes any interrupted commit, so readers never see partial or missing loads. Removed
loads are archived under ``_history``. This requires atomic renames and a single writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from cambist.functions.dates import checked_label
from cambist.session import limit_listing_parallelism
from cambist.sources.files import FileSystem

Writer = Callable[[str], None]


class LoadFolders:
    """Manages the load partitions under ``path``. A ``Writer`` writes ``day=`` partitions to a given directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.files = FileSystem(spark, path)
        self.path = path

    def locations(self) -> dict[str, str]:
        """Map each load label to its partition path."""
        base_paths = [
            self.path,
            *(f"{commit_path}/replacing" for commit_path in self._pending()),
        ]
        return {
            label: f"{base_path}/day={label}"
            for base_path in base_paths
            for label in self._labels_in(base_path)
        }

    def scans(
        self, reader: DataFrameReader, labels: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Read all or selected loads. Multiple DataFrames are returned only while an overwrite is pending."""
        paths_by_base = defaultdict(list)
        for label, partition_path in self.locations().items():
            if labels is None or label in labels:
                paths_by_base[partition_path.rsplit("/", 1)[0]].append(partition_path)
        with limit_listing_parallelism(self._spark):
            return [
                reader.load(paths, basePath=base_path)
                for base_path, paths in paths_by_base.items()
            ]

    def replace(self, write_fn: Writer, labels: Iterable[str] = ()) -> None:
        """Overwrite every load that ``write_fn`` writes. Loads in ``labels`` that it does not write are truncated."""
        labels = [checked_label(label) for label in labels]
        self.finish_pending()
        staging_path = self._stage(write_fn, "replacing")
        for label in labels:
            self.files.make_folder(f"{staging_path}/replacing/day={label}")
        self._commit(staging_path, _generate_commit_id())

    def extend(self, write_fn: Writer, commit_id: str) -> None:
        """Append the files that ``write_fn`` writes to their loads, unless ``commit_id`` was already applied."""
        self.finish_pending()
        if not self.files.exists(f"{self.path}/_history/{commit_id}"):
            self._commit(self._stage(write_fn, "adding"), commit_id)

    def retire(self, labels: Collection[str]) -> None:
        """Archive loads under ``_history``, each with a single rename."""
        self.finish_pending()
        archive_path = f"{self.path}/_history/{_generate_commit_id()}/retired"
        for label in set(labels) & set(self._labels_in(self.path)):
            self.files.move(f"{self.path}/day={label}", f"{archive_path}/day={label}")

    def finish_pending(self) -> None:
        """Move committed loads into place. Every step is safe to retry after an interruption."""
        for commit_path in self._pending():
            for name in self.files.names(f"{commit_path}/replacing"):
                if self.files.exists(f"{self.path}/{name}"):
                    self.files.move(
                        f"{self.path}/{name}", f"{commit_path}/retired/{name}"
                    )
                self.files.move(
                    f"{commit_path}/replacing/{name}", f"{self.path}/{name}"
                )
            self._merge(f"{commit_path}/adding", self.path)
            self.files.move(
                commit_path, f"{self.path}/_history/{commit_path.rsplit('/', 1)[1]}"
            )

    def _stage(self, write_fn: Writer, operation: str) -> str:
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self.files.make_folder(staging_path)
        write_fn(f"{staging_path}/{operation}")
        for label in self._labels_in(f"{staging_path}/{operation}"):
            checked_label(label)
        return staging_path

    def _commit(self, staging_path: str, commit_id: str) -> None:
        self.files.move(staging_path, f"{self.path}/_pending/{commit_id}")
        self.finish_pending()

    def _merge(self, source: str, target: str) -> None:
        for name in self.files.names(source):
            if self.files.exists(f"{target}/{name}"):
                self._merge(f"{source}/{name}", f"{target}/{name}")
            else:
                self.files.move(f"{source}/{name}", f"{target}/{name}")

    def _pending(self) -> list[str]:
        return [
            f"{self.path}/_pending/{name}"
            for name in self.files.names(f"{self.path}/_pending")
        ]

    def _labels_in(self, base_path: str) -> list[str]:
        return [
            name.removeprefix("day=")
            for name in self.files.names(base_path)
            if name.startswith("day=")
        ]


def _generate_commit_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
