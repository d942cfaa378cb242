"""Atomic writes to plain folders.

Spark's overwrite mode deletes the old output before writing the new one, so a failure in between
loses both. Here every write goes to a new ``commit=N`` folder and becomes visible only once its
empty marker file is created::

    commit=1/  commit=2/  commit=3/        (3 was interrupted, and is ignored)
    _published/0/1.full  _published/0/2.delta.7

Markers are grouped in pages of 1000, so recent ones can be found without listing the whole history.
A folder supports one writer at a time and any number of concurrent readers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fieldtally.sinks.folders import create_marker, exists, find, list_names

COMMIT = "commit"

_MARKERS_PER_PAGE = 1000


@dataclass(frozen=True)
class Commit:
    """A published write. A full commit is a snapshot that supersedes all earlier commits.

    ``scope`` is metadata that identifies which data the commit covers without reading it. A full
    commit with scope ``(i, n)`` covers only the i-th of n splits, and ``share`` returns i.
    """

    number: int
    path: str
    full: bool
    batch: int | None
    scope: tuple[int, ...] = ()

    @property
    def share(self) -> int:
        return self.scope[0] if self.scope else 0


def list_latest_commits(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the latest commit path in each folder matching ``pattern``, using a single listing."""
    latest_versions: dict[str, int] = {}
    for marker in find(spark, parent, f"{pattern}/_published/*/*"):
        folder, _, relative_path = marker.rpartition("/_published/")
        version = int(relative_path.partition("/")[2].partition(".")[0])
        latest_versions[folder] = max(latest_versions.get(folder, 0), version)
    return [
        f"{folder}/{COMMIT}={version}" for folder, version in latest_versions.items()
    ]


class CommitFolder:
    """A folder that is updated through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(
        self,
        writer: DataFrameWriter,
        full: bool,
        batch: int | None = None,
        scope: tuple = (),
    ) -> str:
        """Write and publish a commit, and return its path. ``batch`` is the input batch id."""
        candidate_versions = count(self.version() + 1)
        version = next(
            n for n in candidate_versions if not exists(self.spark, self._folder(n))
        )
        writer.mode("errorifexists").save(self._folder(version))
        marker = f"{version}.{'full' if full else 'delta'}" + (
            "" if batch is None else f".{batch}"
        )
        marker += "".join(f"_{bound:d}" for bound in scope)
        create_marker(
            self.spark,
            f"{self.path}/_published/{version // _MARKERS_PER_PAGE}/{marker}",
        )
        return self._folder(version)

    def history(self, after: int | None = None) -> list[Commit]:
        """Return all published commits, or those after the given version, oldest first."""
        return list(takewhile(lambda c: c.number > (after or 0), self._newest_first()))[
            ::-1
        ]

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, back to a full commit for every split."""
        live_commits, covered_splits = [], set()
        for commit in self._newest_first():
            live_commits.append(commit)
            if commit.full:
                covered_splits.add(commit.share)
                if not commit.scope or len(covered_splits) == commit.scope[1]:
                    break
        return live_commits[::-1]

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return next((commit.number for commit in self._newest_first()), 0)

    def last_batch(self) -> int | None:
        """Return the most recently committed batch id, if any."""
        return next(
            (c.batch for c in self._newest_first() if c.batch is not None), None
        )

    def scan(
        self, commits: list[Commit], schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the given commits, with each row's commit number in the ``commit`` column."""
        reader = self.spark.read.format(file_format).schema(
            f"{schema}, {COMMIT} BIGINT"
        )
        if not commits:
            return reader.load([]).limit(0)
        return reader.option("basePath", self.path).load(
            [commit.path for commit in commits]
        )

    def superseded(self) -> list[str]:
        """Return commit paths that new readers no longer use, for a retention policy to expire."""
        commits = self.history()
        return [commit.path for commit in commits[: len(commits) - len(self.live())]]

    def _newest_first(self) -> Iterator[Commit]:
        pages = list_names(self.spark, f"{self.path}/_published")
        for page in sorted(pages, key=int, reverse=True):
            commits = map(
                self._commit, list_names(self.spark, f"{self.path}/_published/{page}")
            )
            yield from sorted(commits, key=lambda commit: commit.number, reverse=True)

    def _commit(self, marker: str) -> Commit:
        name, *scope = marker.split("_")
        version, commit_type, *batch_suffix = name.split(".")
        path = self._folder(version)
        batch = int(batch_suffix[0]) if batch_suffix else None
        return Commit(
            int(version), path, commit_type == "full", batch, tuple(map(int, scope))
        )

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{COMMIT}={version}"
