"""Crash-safe replacement of a folder or some of its partitions.

Spark's default overwrite deletes the target before computing any output. This module instead
stages new data and then renames it into place, using three hidden folders next to the target:

* ``_staging`` holds in-progress writes,
* ``_outgoing`` holds the old data between the two renames,
* ``_replaced`` archives the old data after the swap.

A folder must have only one writer at a time. Readers never modify anything: if a swap is in
progress or was interrupted, they read the old data from ``_outgoing``.
"""

from collections.abc import Iterator, Set
from contextlib import contextmanager
from datetime import UTC, datetime

from hoplake.location import Location, TempDirectory


@contextmanager
def replacing(folder: Location) -> Iterator[Location]:
    """Yield a staging path that replaces ``folder`` if the block succeeds."""
    with _staging(folder) as staging_dir:
        yield staging_dir
        with _swap_with_recovery(folder):
            if folder.exists():
                folder.move_to(_outgoing(folder) / "table")
            staging_dir.move_to(folder)


@contextmanager
def replacing_splits(folder: Location, names: Set[str]) -> Iterator[Location]:
    """Like ``replacing``, but swap in each partition that the block writes.

    Partitions listed in ``names`` are archived even if no replacement is written.
    """
    with _staging(folder) as staging_dir:
        yield staging_dir
        with _swap_with_recovery(folder):
            staged_names = _list_child_names(staging_dir)
            existing_names = _list_child_names(folder)
            archive_dir = _new_archive_location(folder)
            outgoing_dir = _outgoing(folder) / "splits"
            for name in sorted(staged_names):
                if name in existing_names:
                    (folder / name).move_to(outgoing_dir / name)
                (staging_dir / name).move_to(folder / name)
            for name in sorted((existing_names & names) - staged_names):
                (folder / name).move_to(archive_dir / name)


def resolve_read_location(folder: Location) -> Location:
    """Return ``folder`` if it exists, or else the ``_outgoing`` path that holds it mid-swap."""
    return folder if folder.exists() else _outgoing(folder) / "table"


def find_stranded_partitions(folder: Location) -> list[Location]:
    """Return the partitions in ``_outgoing`` whose replacements are not yet in place."""
    outgoing_partitions = (_outgoing(folder) / "splits").children()
    return [
        partition
        for partition in outgoing_partitions
        if not (folder / partition.name).exists()
    ]


def recover(folder: Location) -> None:
    """Finalize a swap, including one interrupted by a crash. Only the writer may call this.

    Outgoing data is archived if its replacement is in place, and restored otherwise.
    """
    table_dir = _outgoing(folder) / "table"
    partitions_dir = _outgoing(folder) / "splits"
    if table_dir.exists():
        table_dir.move_to(_new_archive_location(folder) if folder.exists() else folder)
    if partitions_dir.exists():
        for partition in find_stranded_partitions(folder):
            partition.move_to(folder / partition.name)
        partitions_dir.move_to(_new_archive_location(folder))


def archive(source: Location, folder: Location, name: str) -> None:
    """Move ``source`` into the archive of ``folder`` under the given name."""
    source.move_to(_new_archive_location(folder) / name)


@contextmanager
def adding(folder: Location, name: str) -> Iterator[Location]:
    """Yield a staging path that becomes the new subfolder ``name`` if the block succeeds."""
    with _staging(folder) as staging_dir:
        yield staging_dir
        staging_dir.move_to(folder / name)


@contextmanager
def _staging(folder: Location) -> Iterator[Location]:
    temp_dir = TempDirectory.create(folder.parent / "_staging", folder.name)
    try:
        yield temp_dir / "data"
    finally:
        temp_dir.remove()


@contextmanager
def _swap_with_recovery(folder: Location) -> Iterator[None]:
    recover(folder)
    try:
        yield
    finally:
        recover(folder)


def _list_child_names(folder: Location) -> set[str]:
    return {entry.name for entry in folder.children()}


def _outgoing(folder: Location) -> Location:
    return folder.parent / "_outgoing" / folder.name


def _new_archive_location(folder: Location) -> Location:
    return (
        folder.parent
        / "_replaced"
        / folder.name
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
