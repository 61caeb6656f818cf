"""Keyed lake tables on plain Parquet, committed atomically as numbered versions.

A table is a folder of versions ``v000001``, ``v000002``, ...  A version gets a marker once all
its files are in place; readers take the newest version that has one, so a failed or
interrupted write is never visible and leaves the previous version current.  One writer per
table is assumed.

A table can be split into parts, such as months.  A merge then writes only the parts that
change, and the marker says which earlier version holds the others.  Small files beside the
marker keep the number of rows of each part, so counting a table reads no data.

``publish`` gives the current version a catalog name, under which SQL users find it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import fs

log = logging.getLogger(__name__)

_PREFIX = "v"
_WIDTH = 6
# Markers of a version, written after all its files have committed: it holds the whole table,
# or what changed since another version.
_MARKER = "_PARTS_COMMITTED"
_SINCE = "_CHANGES_SINCE-"
# One file per part of a version: its rows, then its name.
_ROWS = "_ROWS-"
_PART = "table_part"
_WHOLE = ""  # name of the only part of a table that is not split
# Text of the error a write raises when its source repeats a key.
_REPEATED_KEY = "merge source repeats key"


class TableExistsError(RuntimeError):
    """The table already has a committed version."""


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


class EmptyPartError(ValueError):
    """A part that must have rows has none."""


@dataclass(frozen=True)
class WriteResult:
    """What a write committed: the table, its new version folder and the rows in it."""

    table: str
    path: str
    rows: int
    created: bool


@dataclass(frozen=True)
class Split:
    """How a table is split: SQL for the part a row belongs to, and whether the row's key decides it."""

    by: str
    of_key: bool = False


@dataclass(frozen=True)
class Part:
    """A part of a table: the folder of its files and its rows (None if they were not counted)."""

    path: str
    rows: int | None


class TableStore:
    """Tables below one lake root, e.g. ``silver/votes`` or ``gold/vote_stats_per_post``.

    ``splits`` names the tables that are kept in parts.
    """

    def __init__(self, spark: SparkSession, root: str, splits: Mapping[str, Split] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.splits = splits or {}

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ versions

    def _entries(self, name: str) -> list[tuple[int, str]]:
        """(version, folder name) of every version folder, committed or not, oldest first."""
        found = []
        for entry in fs.child_dirs(self.spark, self.location(name)):
            number = entry[len(_PREFIX) :].split("-", 1)[0]
            if entry.startswith(_PREFIX) and number.isdigit():
                found.append((int(number), entry))
        return sorted(found)

    def _names(self, path: str) -> list[str]:
        """What a version folder holds; nothing if it is not committed."""
        names = fs.child_names(self.spark, path)
        return names if any(x == _MARKER or x.startswith(_SINCE) for x in names) else []

    def versions(self, name: str) -> list[int]:
        """The committed versions, oldest first."""
        return [number for number, entry in self._entries(name) if self._names(f"{self.location(name)}/{entry}")]

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None when the table does not exist."""
        paths = (f"{self.location(name)}/{entry}" for _, entry in reversed(self._entries(name)))
        return next((path for path in paths if self._names(path)), None)

    def current_version(self, name: str) -> int | None:
        path = self.current_path(name)
        return None if path is None else int(path.rsplit("/", 1)[-1][len(_PREFIX) :].split("-", 1)[0])

    def parts(self, name: str, version: int | None = None) -> dict[str, Part]:
        """The parts of the table's current version, or of an earlier one; none when there is no such version."""
        found: dict[str, Part] = {}
        folders = dict(self._entries(name))
        version = self.current_version(name) if version is None else version
        while version in folders:
            path = f"{self.location(name)}/{folders[version]}"
            names = self._names(path)
            counts = [x.removeprefix(_ROWS).split("-", 1) for x in names if x.startswith(_ROWS)]
            for rows, part in counts or [(None, _WHOLE)] * (_MARKER in names):
                folder = path if part == _WHOLE else f"{path}/{_PART}={part}"
                found.setdefault(part, Part(folder, None if rows is None else int(rows)))
            version = next((int(x.removeprefix(_SINCE)) for x in names if x.startswith(_SINCE)), None)
        return found

    def current_tag(self, name: str) -> str | None:
        """The tag the newest committed version was written with, if any."""
        folder = (self.current_path(name) or "").rsplit("/", 1)[-1]
        return folder.split("-", 1)[1] if "-" in folder else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # ------------------------------------------------------------ reading

    def _paths(self, name: str, version: int | None = None, only: Iterable[str] | None = None) -> list[str]:
        """Folders that hold the table's rows; one without rows if it has none."""
        parts = self.parts(name, version)
        if not parts:
            what = "no committed version" if version is None else f"no version {version}"
            raise FileNotFoundError(f"table {name!r} has {what} below {self.root}")
        if only is not None and not any(parts[x].rows for x in only if x in parts):
            raise FileNotFoundError(f"table {name!r} has no rows in its parts {list(only)}")
        chosen = parts if only is None else {x: parts[x] for x in only if x in parts}
        return [x.path for x in chosen.values() if x.rows != 0] or [parts[_WHOLE].path]

    def read(self, name: str, part: str | None = None, version: int | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The table's current rows, or those of an earlier version, or ``only`` those of some parts.

        ``part`` names a data set of a version written with ``replace_parts``.
        """
        if part is not None:
            return self.spark.read.parquet(f"{self._paths(name, version)[0]}/{part}")
        return self.spark.read.parquet(*self._paths(name, version, only))

    def rows(self, name: str) -> int:
        """Rows of the current version, without reading it."""
        counts = [x.rows for x in self.parts(name).values()]
        return self.read(name).count() if None in counts else sum(counts)

    def register_view(self, name: str, view: str | None = None) -> str:
        """Make the table's current version queryable by name in SQL (a session temp view).

        The view is pinned to the version current now; call again after a new commit.
        """
        view = view or name.replace("/", "_")
        self.read(name).createOrReplaceTempView(view)
        return view

    def publish(self, name: str, catalog_name: str) -> None:
        """Let ``catalog_name`` (such as ``silver.votes``) show the table's current version.

        The namespace is created when absent.  The name is a view, so moving it to a newer
        version is one step and files are never touched.
        """
        folders = ",".join(x.removeprefix(f"{self.location(name)}/") for x in self._paths(name))
        namespace = catalog_name.rsplit(".", 1)[0]
        place = {"place": f"{self.root}/{namespace}"}
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :place", args=place)
        self.spark.sql(f"CREATE OR REPLACE VIEW {catalog_name} AS SELECT * FROM parquet.`{self.location(name)}/{{{folders}}}`")

    # ------------------------------------------------------------ writing

    def _next_path(self, name: str, tag: str | None = None) -> str:
        entries = self._entries(name)
        # Skip past any folder a failed attempt left behind, committed or not.
        number = (entries[-1][0] + 1) if entries else 1
        folder = f"{_PREFIX}{number:0{_WIDTH}d}" + (f"-{tag}" if tag else "")
        return f"{self.location(name)}/{folder}"

    def replace_parts(self, name: str, parts: dict[str, DataFrame], tag: str | None = None) -> None:
        """Commit several data sets as one version: readers see all of them or none."""
        path = self._next_path(name, tag)
        for part, df in parts.items():
            df.write.parquet(f"{path}/{part}")
        fs.touch(self.spark, f"{path}/{_MARKER}")
        log.info("table %s: committed %s at %s", name, list(parts), path)

    def _write(self, name: str, df: DataFrame, path: str, sort_by: Sequence[str], max_rows_per_file: int = 0) -> None:
        """Add ``df`` to a version that is not committed yet, each row in the folder of its part."""
        split = self.splits.get(name)
        if split:
            df = df.withColumn(_PART, F.expr(split.by).cast("string"))
        order = [_PART, *sort_by] if split else list(sort_by)
        if order:
            # Local sort only: rows of each file are clustered, so Parquet min/max
            # statistics let range filters on these columns skip row groups.
            df = df.sortWithinPartitions(*order)
        writer = df.write.mode("append").option("maxRecordsPerFile", max_rows_per_file)
        try:
            (writer.partitionBy(_PART) if split else writer).parquet(path)
        except Exception as error:
            if _REPEATED_KEY in str(error):
                raise DuplicateKeyError(f"{name}: {_REPEATED_KEY}") from error
            raise

    def _commit(self, name: str, path: str, schema, emptied: Iterable[str] = (), since: int | None = None, required: Iterable[str] = ()) -> WriteResult:
        """Make the version at ``path`` current; parts it lacks are as in version ``since``, but for ``emptied`` ones."""
        created = since is None and not self.exists(name)
        rows = self.spark.read.schema(schema).parquet(path).groupBy(_part_of_file().alias("part")).count()
        counts = dict.fromkeys(emptied, 0) | {x["part"]: x["count"] for x in rows.collect()}  # from file footers
        missing = [x for x in required if not counts.get(x)]
        if missing:
            raise EmptyPartError(f"{name}: no rows for {', '.join(missing)}")
        others = {} if since is None else {k: v.rows for k, v in self.parts(name, since).items() if k not in counts}
        since = since if others else None
        total = sum(x or 0 for x in [*counts.values(), *others.values()])
        if not total and None not in others.values():
            self.spark.createDataFrame([], schema).write.mode("append").parquet(path)
            counts, since = {_WHOLE: 0}, None
        for part, n in counts.items():
            fs.touch(self.spark, f"{path}/{_ROWS}{n}-{part}")
        fs.touch(self.spark, f"{path}/{_MARKER}" if since is None else f"{path}/{_SINCE}{since}")
        log.info("table %s: committed %s at %s", name, counts, path)
        return WriteResult(name, path, total, created)

    def create(self, name: str, df: DataFrame) -> WriteResult:
        """Create the table from ``df``; fails if it already exists."""
        if self.exists(name):
            raise TableExistsError(f"table {name!r} already exists")
        return self.replace(name, df)

    def replace(self, name: str, df: DataFrame, tag: str | None = None, sort_by: Sequence[str] = ()) -> WriteResult:
        """Commit ``df`` as the table's new content (creating the table if needed).

        ``tag`` is kept with the version (for example a stream's batch id), so a writer
        can tell whether its last write was committed.
        """
        path = self._next_path(name, tag)
        self._write(name, df, path, sort_by)
        return self._commit(name, path, df.schema)

    def replace_split(self, name: str, df: DataFrame, required: Iterable[str] = (), max_rows_per_file: int = 0) -> WriteResult:
        """Replace each part that ``df`` has rows of, and leave the table's other parts alone.

        Nothing is committed when ``df`` has no rows of a ``required`` part.
        """
        since = self.current_version(name)
        path = self._next_path(name)
        self._write(name, df, path, (), max_rows_per_file)
        return self._commit(name, path, df.schema, since=since, required=required)

    def restore(self, name: str, version: int) -> None:
        """Set the table back to an earlier version, as a new version; none is lost and no file is copied."""
        if version not in self.versions(name):
            raise FileNotFoundError(f"table {name!r} has no version {version} below {self.root}")
        fs.touch(self.spark, f"{self._next_path(name)}/{_SINCE}{version}")

    def merge(self, name: str, source: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()) -> WriteResult:
        """Upsert ``source`` into the table on ``keys``: matched rows replaced whole, new rows added.

        The source is written first, so it is computed once; one that holds a key twice fails
        this write, and nothing is committed.  Then the other rows are copied, of those
        parts only that the source adds to or takes rows from.  ``sort_by`` orders the rows
        within each written file.
        """
        current = self.read(name)
        path = self._next_path(name)
        self._write(name, unique_keys(source.select(current.columns), keys), path, sort_by)
        written = self.spark.read.schema(current.schema).parquet(path)
        added = {x.removeprefix(f"{_PART}=") for x in fs.child_dirs(self.spark, path) if x.startswith(_PART)}
        return self._without(name, written.select(*keys), keys, path, sort_by, added)

    def delete(self, name: str, gone: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()) -> WriteResult:
        """Remove the rows whose ``keys`` are in ``gone``; only parts that hold some are written again."""
        return self._without(name, gone.select(*keys), keys, self._next_path(name), sort_by, set())

    def _without(self, name: str, gone: DataFrame, keys: Sequence[str], path: str, sort_by: Sequence[str], added: set[str]) -> WriteResult:
        """Commit the version at ``path`` after adding the current rows, without those in ``gone``, of all parts that change."""
        keys, current, parts = list(keys), self.read(name), self.parts(name)
        split = self.splits.get(name)
        if split is None or _WHOLE in parts:
            changed = set(parts)
        elif split.of_key and added:
            changed = added
        else:
            held = current.select(*keys, _part_of_file().alias("part")).join(gone, keys, "left_semi")
            changed = added | {x.part for x in held.select("part").distinct().collect()}  # one row per part
        if any(parts[x].rows != 0 for x in changed if x in parts):
            rest = self.spark.read.schema(current.schema).parquet(*self._paths(name, only=changed))
            self._write(name, rest.join(gone, keys, "left_anti").select(current.columns), path, sort_by)
        elif not added:
            current.limit(0).write.mode("append").parquet(path)
        return self._commit(name, path, current.schema, emptied=changed, since=self.current_version(name))

    def create_or_merge(self, name: str, df: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()) -> WriteResult:
        """Create the table on the first run, upsert into it on later runs."""
        if self.exists(name):
            return self.merge(name, df, keys, sort_by)
        return self.replace(name, unique_keys(df, keys), sort_by=sort_by)


def _part_of_file() -> Column:
    """The part that the file of a row belongs to."""
    return F.regexp_extract(F.col("_metadata.file_path"), rf"/{_PART}=([^/]*)/[^/]*$", 1)


def unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with a check that fails the job reading it when some key occurs more than once.

    The check is a count per key over a window partitioned by the keys, evaluated in the
    same job as the write: a source already partitioned by its keys (the output of a
    grouping or of a join on them) is neither shuffled nor computed a second time.
    """
    keys = list(keys)
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.concat(F.lit(f"{_REPEATED_KEY} "), F.to_json(F.struct(*keys)))
    checked = df.withColumn("_key_rows", repeats)
    return checked.filter(F.when(F.col("_key_rows") > 1, F.raise_error(message)).otherwise(F.lit(True))).drop("_key_rows")
