"""Version manifests that list the Parquet directories making up a table."""

import json
from bisect import bisect_left
from collections.abc import Collection
from typing import Any, NamedTuple

from tillhouse.sources.filesystem import Folder


class Part(NamedTuple):
    """A data directory. ``root`` and ``partition`` are None if the data is unpartitioned."""

    path: str
    root: str | None = None
    partition: str | None = None

    def moved(self, old: str, new: str) -> "Part":
        """Return this part with the path prefix ``old`` replaced by ``new``, or unchanged if not under ``old``."""
        if not self.path.startswith(f"{old}/"):
            return self
        return Part(
            new + self.path.removeprefix(old),
            self.root and new + self.root.removeprefix(old),
            self.partition,
        )


class TableVersion(NamedTuple):
    """A table snapshot. ``notes`` holds metadata that a job commits along with its data."""

    number: int
    ddl: str
    parts: list[Part]
    notes: dict[str, Any]

    def holding(self, partitions: Collection) -> list[Part]:
        """Return the parts that may contain rows of the given partitions."""
        partition_values = {None, *map(str, partitions)}
        return [part for part in self.parts if part.partition in partition_values]

    @property
    def mixed_parts(self) -> list[Part]:
        """The unpartitioned parts."""
        return self.holding([])


def _version_file_path(table_name: str, number: int) -> str:
    return f"{table_name}/versions/{number:010d}.json"


def get_latest_version(warehouse: Folder, table_name: str) -> TableVersion | None:
    """Find a table's latest version by exponential search. Versions are numbered from 1 without gaps."""

    def is_missing(number: int) -> bool:
        return not warehouse.has(_version_file_path(table_name, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 4
    number = bisect_left(range(upper_bound), True, lo=1, key=is_missing) - 1
    if number == 0:
        return None
    version = TableVersion(
        **json.loads(warehouse.read_text(_version_file_path(table_name, number)))
    )
    return version._replace(
        parts=[Part(*part).moved(".", warehouse.location) for part in version.parts]
    )


def save_version(warehouse: Folder, table_name: str, version: TableVersion) -> None:
    """Write a version manifest. Paths inside the warehouse are stored as relative so it can be relocated."""
    portable = version._replace(
        parts=[part.moved(warehouse.location, ".") for part in version.parts]
    )
    warehouse.create_text(
        _version_file_path(table_name, version.number), json.dumps(portable._asdict())
    )
