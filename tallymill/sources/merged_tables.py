"""Merge-on-read tables that support incremental updates without a full rewrite.

Each batch of changes is one Parquet directory, and reads merge the directories with a regular aggregation.
A directory is committed atomically under its version number, so an interrupted writer leaves the tables
readable and a replayed batch is detected.
"""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallymill.operators.joins import can_broadcast, estimate_size_bytes
from tallymill.operators.reports import create_literal_table
from tallymill.sources.folders import Folder, AtomicDirectory
from tallymill.sources.outputs import publish_atomically

# Every 8th version is compacted with the previous 7, every 64th with the previous 63, and so on. A reader
# opens a logarithmic number of directories, and a row is rewritten a logarithmic number of times.
FOLDERS_PER_MERGE = 8
# How long to retain a superseded directory for queries that are still reading it.
RETENTION_SECONDS = 3600


@dataclass(frozen=True)
class MergeSpec:
    """A table's schema, its non-null key, and the associative aggregation that produces one row per key."""

    schema: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] = lambda df: df


class _VersionRange(NamedTuple):
    """The inclusive range of versions stored in one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"v{self.first:08d}-{self.last:08d}"


class MergedTables:
    """One or more named tables in a directory that are versioned and committed together.

    A writer removes only the superseded directories that it wrote itself. Those from earlier runs remain
    until the owner cleans them up; ``superseded`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Mapping[str, MergeSpec]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = rules
        self._written: dict[_VersionRange, AtomicDirectory] = {}
        self._superseded_at: dict[_VersionRange, float] = {}
        self._known: list[_VersionRange] | None = None

    def refresh(self) -> None:
        """Refresh the cached version listing. A writer needs this only once, since it tracks its own commits."""
        self._known = self._current()

    def next_version(self) -> int:
        """The first version that is not stored yet; 0 for new tables."""
        return max((span.last + 1 for span in self._known_spans()), default=0)

    def read(self, name: str, refresh: bool = True) -> DataFrame:
        """Read the current snapshot of one table.

        The oldest directory, the base, is the largest. If the keys of the later ones can be broadcast, only the
        base rows with those keys are shuffled. Otherwise all rows go through one aggregation.
        """
        active_spans = self._current() if refresh else self._known_spans()
        spec = self._rules[name]
        if len(active_spans) <= 1:
            return self._scan(name, active_spans)
        changes = self._scan(name, active_spans[:-1])
        base = self._scan(name, active_spans[-1:])
        keys = changes.select(*spec.keys)
        if not can_broadcast(estimate_size_bytes(keys)):
            return spec.merge(self._scan(name, active_spans)).select(*base.columns)
        unchanged, changed = (
            base.join(broadcast(keys), keys.columns, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged.unionByName(spec.merge(changed.unionByName(changes))).select(
            *base.columns
        )

    def merge(self, version: int, changes: Mapping[str, DataFrame]) -> None:
        """Merge rows into every table as one new version."""
        n_versions = 1
        while (version + 1) % (n_versions * FOLDERS_PER_MERGE) == 0:
            n_versions *= FOLDERS_PER_MERGE
        spans_to_compact = [
            span for span in self._known_spans() if span.first > version - n_versions
        ]
        if spans_to_compact:
            changes = {
                name: self._scan(name, spans_to_compact).unionByName(df)
                for name, df in changes.items()
            }
        first_version = min((span.first for span in spans_to_compact), default=version)
        self._write(_VersionRange(first_version, version), changes)

    def replace(self, version: int, tables: Mapping[str, DataFrame]) -> None:
        """Replace the full contents of every table as one new version."""
        self._write(_VersionRange(0, version), tables)

    def superseded(self) -> list[str]:
        """Return the paths of the directories that new readers no longer need."""
        return [
            f"{self._folder.path}/{span.name}"
            for span in sorted(set(self._spans()) - set(self._current()))
        ]

    def _write(self, span: _VersionRange, tables: Mapping[str, DataFrame]) -> None:
        if span.last < self.next_version():
            raise FileExistsError(
                f"Version {span.last} of {self._folder.path} is stored already."
            )
        merged = {name: spec.merge(tables[name]) for name, spec in self._rules.items()}
        version_dir = publish_atomically(
            self._spark, f"{self._folder.path}/{span.name}", merged
        )
        self._known = [
            span,
            *(older for older in self._known_spans() if older.last < span.first),
        ]
        self._retire_own_folders(span)
        self._written[span] = version_dir

    def _retire_own_folders(self, latest_span: _VersionRange) -> None:
        now = time.monotonic()
        for span in list(self._written):
            if span.first >= latest_span.first:
                self._superseded_at.setdefault(span, now)
            if (
                span in self._superseded_at
                and now - self._superseded_at[span] >= RETENTION_SECONDS
            ):
                del self._superseded_at[span]
                self._written.pop(span).remove()

    def _known_spans(self) -> list[_VersionRange]:
        if self._known is None:
            self.refresh()
        return self._known

    def _spans(self) -> list[_VersionRange]:
        matches = (re.fullmatch(r"v(\d+)-(\d+)", name) for name in self._folder.names())
        return [
            _VersionRange(int(match[1]), int(match[2])) for match in matches if match
        ]

    def _current(self) -> list[_VersionRange]:
        """Return the active ranges, which cover every version exactly once, newest first."""
        active_spans: list[_VersionRange] = []
        for span in sorted(self._spans(), key=lambda span: -span.last):
            if not active_spans or span.last < active_spans[-1].first:
                active_spans.append(span)
        return active_spans

    def _scan(self, name: str, spans: list[_VersionRange]) -> DataFrame:
        schema = self._rules[name].schema
        paths = [f"{self._folder.path}/{span.name}/{name}" for span in spans]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_table(self._spark, [], schema)
        )
