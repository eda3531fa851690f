"""Publish the six stored tables as plain Parquet at fixed paths for SQL clients and dashboards.

A client only needs the directory: every Parquet file in it is current, and history tables are
partitioned by period. Updates are incremental, so a load writes only the rows it added and a
withdrawal writes none. Each set of files has a hidden manifest that records its source paths in
the warehouse for the next update.

Nothing is deleted. Stale files are archived in a sibling ``_superseded`` directory.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass, replace

from loanscape.errors import LedgerError
from loanscape.runtime import run_concurrently
from loanscape.schema import HISTORY_TABLES, STORED_TABLES
from loanscape.sources.catalog import (
    register_table,
    is_registered,
    refresh_table,
    write_bucketed,
)
from loanscape.sources.files import FileSystem, get_sibling_path, make_unique_name
from loanscape.sources.partitions import discover_layout, period_of
from loanscape.sources.store import TableStore

_MANIFEST_PREFIX = "_receipt-"


@dataclass(frozen=True)
class Publication:
    """Publication settings: table directories, catalog schema and history bucket count."""

    folders: dict[str, str]
    schema: str
    buckets: int


def validate_publication(store: TableStore, publication: Publication) -> None:
    """Raise if a target directory has untracked files or the schema has conflicting tables."""
    for table in STORED_TABLES:
        _TableUpdate(store, publication, table)


def sync_publication(store: TableStore, publication: Publication) -> None:
    """Sync each published directory with its table's current rows. Safe to rerun if interrupted.

    All new files are staged before any directory changes. Loans are then removed first and added
    last, so a client never sees a new or withdrawn loan without its related rows.
    """
    updates = {
        table: _TableUpdate(store, publication, table) for table in STORED_TABLES
    }
    loans_update, *other_updates = updates.values()
    try:
        run_concurrently(
            store.spark, {table: update.write for table, update in updates.items()}
        )
        loans_update.take_away()
        for update in other_updates:
            update.take_away()
            update.bring_in()
        loans_update.bring_in()
    finally:
        for update in updates.values():
            update.discard_draft()


@dataclass(frozen=True)
class _FolderDiff:
    """Stale files and missing sources for one partition or dimension table directory."""

    stale_files: list[str]
    missing_sources: list[str]
    keeps_files: bool


class _TableUpdate:
    """An incremental update of one table's published directory."""

    def __init__(self, store: TableStore, publication: Publication, table: str):
        self._store = store
        self._publication = publication
        self._part = store.link(table)
        self._folder = publication.folders[table]
        self._files = FileSystem(store.spark, self._folder)
        self._name = make_unique_name()
        self._draft = f"{get_sibling_path(self._folder, '_incoming')}-{self._name}"

        sources = self._sources()
        partitions = (
            f"/{name}" for name in self._files.names_in(self._folder) if period_of(name)
        )
        subdirs = sorted({"", *sources, *partitions})
        self._gaps = {
            subdir: self._survey(subdir, sources[subdir]) for subdir in subdirs
        }
        self._declaration = (
            publication.schema,
            table,
            self._folder,
            publication.buckets,
        )
        self._is_declared = is_registered(store.spark, *self._declaration)

    def write(self) -> None:
        """Write the missing rows to a staging directory that clients do not read."""
        if not self._is_declared:
            register_table(self._store.spark, *self._declaration)
        missing = [
            source for diff in self._gaps.values() for source in diff.missing_sources
        ]
        if not missing:
            return
        df = self._store.read_part(replace(self._part, folders=tuple(missing)))
        if self._part.table in HISTORY_TABLES:
            write_bucketed(
                df, self._publication.schema, self._draft, self._publication.buckets
            )
        else:
            df.write.parquet(self._draft)

    def take_away(self) -> None:
        """Archive stale files. A partition with no current files is moved in a single rename."""
        archive_dir = f"{get_sibling_path(self._folder, '_superseded')}/{self._name}"
        paths = []
        for subdir, diff in self._gaps.items():
            move_partition = (
                subdir
                and not diff.keeps_files
                and self._files.exists(self._folder + subdir)
            )
            paths += (
                [subdir]
                if move_partition
                else [f"{subdir}/{name}" for name in diff.stale_files]
            )
        for path in paths:
            self._files.move(self._folder + path, archive_dir + path)
        if paths:
            self._refresh()

    def bring_in(self) -> None:
        """Publish the staged files, manifest first. A new partition is moved in a single rename."""
        self._files.make_folder(self._folder)
        for subdir, diff in self._gaps.items():
            if not diff.missing_sources:
                continue
            names = [
                name
                for name in self._files.names_in(self._draft + subdir)
                if _is_data_file(name)
            ]
            manifest_name = f"{_MANIFEST_PREFIX}{self._name}.json"
            manifest = {
                "sources": diff.missing_sources,
                "buckets": self._publication.buckets,
            }
            manifest = json.dumps({**manifest, "files": names})
            self._files.create_text(f"{self._draft}{subdir}/{manifest_name}", manifest)
            move_partition = subdir and not diff.keeps_files
            for path in (
                [subdir]
                if move_partition
                else [f"{subdir}/{name}" for name in (manifest_name, *names)]
            ):
                self._files.move(self._draft + path, self._folder + path)
        self._refresh()

    def discard_draft(self) -> None:
        self._files.remove_tree(self._draft)

    def _refresh(self) -> None:
        refresh_table(self._store.spark, self._publication.schema, self._part.table)

    def _sources(self) -> dict[str, set[str]]:
        """Group warehouse source paths by target subdirectory, relative to the table directory."""
        if self._part.table not in HISTORY_TABLES:
            return defaultdict(set, {"": set(self._part.folders)})
        layout = discover_layout(self._store.spark, self._part)
        sources = defaultdict(set)
        if layout.plain:
            raise LedgerError(
                f"{self._part.table} must be partitioned before it is published"
            )
        for path in layout.partitions:
            sources[path[path.rindex("/") :]].add(path)
        return sources

    def _survey(self, subdir: str, sources: set[str]) -> _FolderDiff:
        """Diff a published directory against its warehouse sources.

        A manifest's files are current if they all exist, all of their sources are still in use
        and the bucket count matches.
        """
        path = self._folder + subdir
        names = set(self._files.names_in(path))
        stale_files, published_sources = [], set()
        untracked_files = {
            name for name in names if _is_data_file(name) and not period_of(name)
        }
        for name in sorted(name for name in names if name.startswith(_MANIFEST_PREFIX)):
            manifest = json.loads(self._files.read_text(f"{path}/{name}"))
            untracked_files.difference_update(manifest["files"])
            if (
                names.issuperset(manifest["files"])
                and sources.issuperset(manifest["sources"])
                and manifest["buckets"] == self._publication.buckets
            ):
                published_sources.update(manifest["sources"])
            else:
                stale_files += [*names.intersection(manifest["files"]), name]
        if untracked_files:
            raise LedgerError(
                f"{path} holds {min(untracked_files)}, which was not published to it"
            )
        return _FolderDiff(
            stale_files, sorted(sources - published_sources), bool(published_sources)
        )


def _is_data_file(name: str) -> bool:
    return not name.startswith(("_", "."))
