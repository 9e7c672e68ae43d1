"""The commit log, which tracks the Parquet directories that make up each warehouse table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from starloom.errors import ConcurrentCommitError
from starloom.sources.files import Folder


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column definitions, data directories and surrogate key high-water mark."""

    columns: list[str]
    folders: list[str] = field(default_factory=list)
    last_key: int = 0

    @property
    def types(self) -> dict[str, str]:
        """Data types by column name, excluding constraints."""
        return dict(column_ddl.split()[:2] for column_ddl in self.columns)


@dataclass
class Commit:
    """A snapshot of all warehouse metadata. `marks` tracks the progress of loads and streams."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)

    @classmethod
    def latest(cls, log_dir: Folder, min_age: timedelta = timedelta()) -> Commit:
        filename = log_dir.last_matching("*.json", min_age)
        if filename is None:
            return cls()
        metadata = json.loads(log_dir.read_text(filename))
        tables = {
            table: StoredTable(**entry) for table, entry in metadata["tables"].items()
        }
        return cls(metadata["number"], tables, metadata["marks"])

    def successor(self) -> Commit:
        return Commit(self.number + 1, dict(self.tables), dict(self.marks))

    def changed_tables(self, base: Commit) -> set[str]:
        return {
            name
            for name, table in self.tables.items()
            if table != base.tables.get(name)
        }

    def publish(self, log_dir: Folder) -> None:
        """Append this commit to the log. Raises ConcurrentCommitError if its number is in use."""
        try:
            log_dir.publish(
                f"{self.number:012d}.json", json.dumps(asdict(self)).encode()
            )
        except FileExistsError as error:
            raise ConcurrentCommitError("another writer committed first") from error
