"""Parquet tables with lookup by name and overwrite, append and upsert operations."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import SchemaDriftError
from tillbook.functions.values import all_of
from tillbook.operators.joins import (
    are_few,
    is_broadcastable,
    join_null_safe,
    join_salted,
    split_by_key_bitmap,
    union_all,
)
from tillbook.schemas import KEYS, SCHEMAS
from tillbook.sources.commits import PARTITION_COLUMN, Commit, CommitFolder
from tillbook.sources.files import Folder
from tillbook.sources.parquet import read_parquet, write_parquet

_WHOLE = "whole"
_APPEND = "append"
_UPSERT = "upsert"
_DELETED, _NUMBER = "_deleted", "_number"
_UPSERT_METADATA_SCHEMA = StructType().add(_DELETED, "boolean").add(_NUMBER, "integer")


def scan_source(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a table by name using its declared schema.

    Reads either a Tillbook table at `<data_dir>/<name>` or plain Parquet at
    `<data_dir>/<name>.parquet`. Missing Parquet columns are read as nulls, so jobs that write
    output pass `verify` to fail on schema drift.
    """
    declared_schema = SCHEMAS[name]
    read_schema = None if verify else declared_schema
    table = Table(spark, f"{data_dir}/{name}", KEYS[name], read_schema)
    if table.exists():
        df = table.read()
    else:
        df = read_parquet(spark, f"{data_dir}/{name}.parquet", schema=read_schema)
    if not verify:
        return df
    require_schema(df, declared_schema, f"{name} in {data_dir}")
    return df.select(*declared_schema.names)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `scan_source` would find a table with this name."""
    has_plain_parquet = Folder(spark, f"{data_dir}/{name}.parquet").exists()
    return has_plain_parquet or Table(spark, f"{data_dir}/{name}").exists()


def require_schema(df: DataFrame, declared: StructType, label: str) -> None:
    """Raise `SchemaDriftError` unless `df` has exactly the declared columns and types."""
    if drift := schema_drift(_drop_internal_columns(df).schema, declared):
        raise SchemaDriftError(f"{label}: {'; '.join(drift)}")


def schema_drift(stored: StructType, declared: StructType) -> list[str]:
    """List differences in column names and types, ignoring column order and nullability."""
    actual, expected = (
        {f.name: f.dataType.simpleString() for f in s} for s in (stored, declared)
    )
    return [
        f"{name} is {actual.get(name, 'missing')} but should be {expected.get(name, 'absent')}"
        for name in actual | expected
        if actual.get(name) != expected.get(name)
    ]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the written rows."""
    return Table(df.sparkSession, path).replace(df)


@dataclass(frozen=True)
class Draft:
    """A staged write that can be validated before readers see it (write-audit-publish)."""

    written: DataFrame
    _table: "Table"
    _commit: Commit

    @property
    def rows(self) -> DataFrame:
        """The full table contents as they will appear once published."""
        if self._commit.kind == _WHOLE:
            return _drop_internal_columns(self.written)
        return self._table._rows(
            [*self._table._live(self._commit.number), self._commit]
        )

    def publish(self) -> "Draft":
        """Commit the write."""
        self._table._folder.finish(self._commit)
        return self


@dataclass(frozen=True)
class Selection:
    """Filters pushed down into a table read to avoid scanning or merging unneeded rows.

    `where` is a predicate on key columns, `parts` lists the partitions to read, and `among` holds
    key values to semi-join against. `among` is broadcast when `are_few` is true.
    """

    where: Column | None = None
    parts: Collection[int] | None = None
    among: DataFrame | None = None
    are_few: bool = False


_ALL_ROWS = Selection()


class Table:
    """A Parquet table with atomic writes that are safe to retry after a failure.

    Reusing a commit number replaces that commit, which makes micro-batch replays idempotent.
    Parquet files are immutable, so upserts are merge-on-read: each stores only the rows for the
    affected keys. Small commits are compacted once the table has `max_writes` live commits.

    `part` is an integer expression derived from the keys that partitions every write. It enables
    partition pruning, and partitions with no upserts are read without merging.
    Set `has_hot_keys` if keys may be heavily skewed, so that merges use salted joins.

    Columns prefixed with `_` are internal. They are returned to the writer but hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        max_writes: int = 32,
        part: Column | None = None,
        has_hot_keys: bool = False,
    ):
        self.part = part
        self._spark = spark
        self._path = path
        self._folder = CommitFolder(spark, path)
        self._keys = keys
        self._schema = schema
        self._max_writes = max_writes
        self._has_hot_keys = has_hot_keys

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, counting only those numbered below `before` if set."""
        return bool(self._live(before))

    def next_number(self) -> int:
        """Return the next commit number."""
        return self._folder.next_number()

    def read(
        self, filters: Column | Selection = _ALL_ROWS, before: int | None = None
    ) -> DataFrame:
        """Read the rows matching `filters`. A `Column` is shorthand for `Selection(where=...)`.

        `before` excludes the latest commit if it has that number, so a replayed micro-batch reads
        the same snapshot as its first attempt.
        """
        if not (commits := self._live(before)):
            raise FileNotFoundError(f"no table has been written at {self._path}")
        return self._rows(
            commits, Selection(filters) if isinstance(filters, Column) else filters
        )

    def draft(self, df: DataFrame) -> Draft:
        """Stage a full overwrite without publishing it."""
        return self._write(df, self._folder.begin(_WHOLE))

    def draft_upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        delete_keys: DataFrame | None = None,
    ) -> Draft:
        """Stage an `upsert` without publishing it."""
        if not self._keys:
            raise ValueError(f"an upsert into {self._path} needs the table's keys")
        changes = df.withColumn(_DELETED, F.lit(False))
        if delete_keys is not None:
            tombstones = delete_keys.select(*self._keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._add(changes, _UPSERT, number)

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self._write(df, self._folder.begin(_WHOLE, number)).publish().written

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append `df` and return the written rows. Do not use on tables that receive upserts."""
        return self._add(df, _APPEND, number).publish().written

    def upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        delete_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows for its keys, and delete `delete_keys`.

        Returns the rows of `df` as written.
        """
        written = self.draft_upsert(df, number, delete_keys).publish().written
        return written.filter(~F.col(_DELETED)).drop(_DELETED, _NUMBER)

    def _live(self, before: int | None = None) -> list[Commit]:
        return [c for c in self._folder.live() if before is None or c.number < before]

    def _add(self, df: DataFrame, kind: str, number: int | None) -> Draft:
        if number is None:
            number = self.next_number()
        if kind == _UPSERT:
            df = df.withColumn(_NUMBER, F.lit(number))
        commits = self._live()
        if commits and number <= commits[-1].number:
            # Only the latest commit may be replayed. Any other would silently overwrite valid data.
            if (commits[-1].first, commits[-1].number, commits[-1].kind) != (
                number,
                number,
                kind,
            ):
                raise ValueError(
                    f"{self._path} is past write {number}; is a checkpoint missing?"
                )
        elif len(commits) >= self._max_writes:
            self._merge_small_writes(commits)
        return self._write(df, self._folder.begin(kind, number, first=number))

    def _merge_small_writes(self, commits: list[Commit]) -> None:
        """Compact commits, starting at the oldest that is no larger than all later ones combined.

        This limits write amplification: a row is rewritten only when compaction doubles the size
        of its commit, so small updates do not repeatedly rewrite a large table.
        """
        sizes = [self._folder.size(commit) for commit in commits]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        recent = commits[start:]
        first = recent[0].first
        number = recent[-1].number
        kinds = {c.kind for c in recent}
        if kinds == {_APPEND}:
            compacted = self._scan(self._folders(recent), self._schema)
            kind = _APPEND
        elif kinds == {_UPSERT} and recent != commits:
            compacted = self._newest_upserts(recent)
            kind = _UPSERT
        else:
            compacted, kind, first = self.read(), _WHOLE, 0
        self._write(compacted, self._folder.begin(kind, number, first)).publish()

    def _write(self, df: DataFrame, commit: Commit) -> Draft:
        self._schema, path = _drop_internal_columns(df).schema, self._folder.path(
            commit
        )
        if self.part is None:
            return Draft(write_parquet(df, path), self, commit)
        partitioned = df.withColumn(PARTITION_COLUMN, F.coalesce(self.part, F.lit(0)))
        partitioned.sortWithinPartitions(
            PARTITION_COLUMN, *self._keys
        ).write.partitionBy(PARTITION_COLUMN).parquet(path)
        if None in self._folder.parts(commit):
            # An empty partitioned write creates no data files, but readers need one for the schema.
            df.limit(0).write.parquet(f"{path}/{PARTITION_COLUMN}=0")
        return Draft(self._scan(self._folders([commit]), df.schema), self, commit)

    def _rows(self, commits: list[Commit], filters: Selection = _ALL_ROWS) -> DataFrame:
        upserts = [c for c in commits if c.kind == _UPSERT]
        base_dirs = self._folders([c for c in commits if c.kind != _UPSERT], filters)
        upserted_parts = set(self._folders(upserts, filters).values())
        dirs_to_merge = [
            path
            for path, part in base_dirs.items()
            if upserted_parts
            and (part in upserted_parts or None in (part, *upserted_parts))
        ]
        dfs = []
        if unchanged_dirs := sorted(base_dirs.keys() - dirs_to_merge):
            dfs.append(self._scan(unchanged_dirs, self._schema, filters))
        if upserts:
            latest_upserts = self._newest_upserts(upserts, filters)
            if dirs_to_merge:
                base_df = self._scan(dirs_to_merge, self._schema, filters)
                parts = {base_dirs[path] for path in dirs_to_merge}
                dfs += self._not_upserted(base_df, upserts, parts, filters)
            dfs.append(latest_upserts.filter(~F.col(_DELETED)))
        return union_all(map(_drop_internal_columns, dfs))

    def _not_upserted(
        self,
        df: DataFrame,
        upserts: list[Commit],
        parts: set[int | None],
        filters: Selection,
    ) -> list[DataFrame]:
        """Return the base rows in the given partitions whose keys appear in no upsert.

        Rows that match no upserted row on partition and leading keys bypass the shuffle.
        """
        dirs = self._folders(upserts, filters)
        paths = [
            path
            for path, part in dirs.items()
            if part in parts or None in (part, *parts)
        ]
        upserted_keys = self._upserted(paths, filters).select(*self._keys)
        unmatched = []
        if filters.among is None and not is_broadcastable(upserted_keys):
            part_cols = [] if self.part is None else [self.part]
            *unmatched, df = split_by_key_bitmap(
                df, upserted_keys, [*part_cols, *self._keys[:2]]
            )
        return [*unmatched, self._join(df, upserted_keys.distinct(), "left_anti")]

    def _upserted(self, paths: Iterable[str], filters: Selection) -> DataFrame:
        schema = self._schema and StructType([*self._schema, *_UPSERT_METADATA_SCHEMA])
        return self._scan(paths, schema, filters)

    def _newest_upserts(
        self, upserts: list[Commit], filters: Selection = _ALL_ROWS
    ) -> DataFrame:
        """Return the rows from the latest upsert for each key, including tombstones."""
        df = self._upserted(self._folders(upserts, filters), filters)
        if len(upserts) == 1:
            return df
        joined = self._join(
            df, df.groupBy(*self._keys).agg(F.max(_NUMBER).alias("_newest"))
        )
        return joined.filter(F.col(_NUMBER) == F.col("_newest")).drop("_newest")

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if not self._has_hot_keys:
            return join_null_safe(df, lookup_df, self._keys, how)
        return join_salted(
            df, lookup_df, self._keys, F.struct(*df.columns), how, null_safe=True
        )

    def _folders(
        self, commits: list[Commit], filters: Selection = _ALL_ROWS
    ) -> dict[str, int | None]:
        """Map the paths to read to their partitions. If all are pruned, keep one for its schema."""
        dirs = [
            (path, part)
            for c in commits
            for part, path in self._folder.parts(c).items()
        ]
        if filters.parts is None:
            return dict(dirs)
        return dict(
            [entry for entry in dirs if entry[1] in (None, *filters.parts)] or dirs[:1]
        )

    def _scan(
        self,
        paths: Iterable[str],
        schema: StructType | None,
        filters: Selection = _ALL_ROWS,
    ) -> DataFrame:
        df = read_parquet(self._spark, *paths, schema=schema)
        if filters.where is not None:
            df = df.filter(filters.where)
        if filters.parts is not None:
            df = df.filter(self.part.isin(*filters.parts))
        if filters.among is None:
            return df
        join_keys = filters.among.columns
        if filters.are_few:
            matched = df.join(F.broadcast(filters.among), join_keys, "left_semi")
        else:
            _, candidates = split_by_key_bitmap(df, filters.among, join_keys)
            matched = join_salted(
                candidates, filters.among, join_keys, F.struct("*"), "left_semi"
            )
        return matched.select(*df.columns)


def read_matching_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    before: int | None = None,
    scan_all_partitions: bool = False,
) -> DataFrame:
    """Read the table rows that match `batch` on `keys`.

    Only the batch's partitions are scanned; set `scan_all_partitions` if its keys may appear in
    others. Each key's min/max range is pushed down to the scans, and non-matching keys are filtered
    out before upserts are merged.
    """
    can_prune = table.part is not None and not scan_all_partitions
    min_max_aggs = (agg_fn(key) for key in keys for agg_fn in (F.min, F.max))
    batch_partitions = F.collect_set(table.part) if can_prune else F.lit(None)
    key_count = F.approx_count_distinct(F.xxhash64(*keys))
    parts, count, *bounds = batch.agg(
        batch_partitions, key_count, *min_max_aggs
    ).first()
    in_range = all_of(
        F.col(key).between(F.lit(low), F.lit(high))
        for key, low, high in zip(keys, bounds[::2], bounds[1::2], strict=True)
    )
    keys_df = batch.select(*keys).distinct()
    return table.read(
        Selection(in_range, parts, keys_df, are_few(batch.sparkSession, count)), before
    )


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    internal_cols = [name for name in df.columns if name.startswith("_")]
    return df.drop(*internal_cols) if internal_cols else df
