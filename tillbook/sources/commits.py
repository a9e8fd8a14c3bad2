"""Atomic writes to a plain directory.

Each write goes to a new subdirectory, which becomes visible only once it has a commit marker.
Readers therefore never see partial writes, a job can read a table while replacing it, and nothing
is overwritten or deleted. Assumes a single writer at a time.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.sources.files import Folder

COMMIT_MARKER = "_COMMITTED"
# Optional column that partitions a commit into subdirectories.
PARTITION_COLUMN = "part"


@dataclass(frozen=True, order=True)
class Commit:
    """A single write that supersedes all earlier commits numbered from `first` to `number`."""

    number: int
    attempt: int
    first: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.number:08d}-{self.attempt:02d}-{self.kind}"

    @classmethod
    def from_name(cls, name: str) -> "Commit":
        first, number, attempt, kind = name.split("-")
        return cls(int(number), int(attempt), int(first), kind)


class CommitFolder:
    """A directory of numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def live(self) -> list[Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        completed = map(Commit.from_name, self._folder.folders_holding(COMMIT_MARKER))
        live_commits: list[Commit] = []
        for commit in sorted(completed, reverse=True):
            if not live_commits or commit.number < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def next_number(self) -> int:
        """Return the next commit number, or 0 if nothing has been committed."""
        return max((commit.number + 1 for commit in self.live()), default=0)

    def begin(self, kind: str, number: int | None = None, first: int = 0) -> Commit:
        """Start a commit with an unused path. By default it will supersede all earlier commits."""
        if number is None:
            number = self.next_number()
        attempts = map(Commit.from_name, self._folder.names(f"*-{number:08d}-*-*"))
        return Commit(
            number, max((c.attempt + 1 for c in attempts), default=0), first, kind
        )

    def finish(self, commit: Commit) -> None:
        """Write the commit marker, making the commit visible to readers."""
        self._folder.touch(f"{commit.name}/{COMMIT_MARKER}")

    def path(self, commit: Commit) -> str:
        """Return the path of a commit's directory."""
        return f"{self._folder.path}/{commit.name}"

    def parts(self, commit: Commit) -> dict[int | None, str]:
        """Map partition values to paths. For an unpartitioned commit, map None to its own path."""
        names = self._folder.names(f"{commit.name}/{PARTITION_COLUMN}=*")
        paths = {
            int(name.partition("=")[2]): f"{self.path(commit)}/{name}" for name in names
        }
        return paths or {None: self.path(commit)}

    def size(self, commit: Commit) -> int:
        """Return the size of a commit in bytes."""
        return self._folder.size(commit.name)

    def latest_path(self) -> str:
        """Return the path of the latest completed commit."""
        live = self.live()
        if not live:
            raise FileNotFoundError(
                f"nothing has been committed at {self._folder.path}"
            )
        return self.path(live[-1])

    def obsolete_paths(self) -> list[str]:
        """List superseded and abandoned writes for a retention job, excluding any in progress."""
        live = self.live()
        attempts = map(Commit.from_name, self._folder.names("[0-9]*-*-*-*"))
        return [
            self.path(c) for c in attempts if live and c < live[-1] and c not in live
        ]
