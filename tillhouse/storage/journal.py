"""A directory of JSON records in which the highest sequence number holds the current state."""

import json
from typing import Any

from tillhouse.files import Location


class Journal:
    """An append-only log for small state, updated atomically by adding a record."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._last_seen: int | None = None

    def last_number(self) -> int | None:
        """Return the latest sequence number, or None if the journal is empty."""
        latest = self._last_seen
        if latest is None:
            stems = (
                entry.name.removesuffix(".json")
                for entry in self.folder.children(reverse=True)
            )
            latest = next((int(stem) for stem in stems if stem.isdigit()), None)
        # A long-running stream writes many records, so list the directory once, then probe for newer ones.
        while latest is not None and self.entry(latest + 1).exists():
            latest += 1
        self._last_seen = latest
        return latest

    def next_number(self) -> int:
        """Return the next sequence number, starting at 0."""
        latest = self.last_number()
        return 0 if latest is None else latest + 1

    def entry(self, sequence_no: int) -> Location:
        """Return the file location of a record."""
        return self.folder / f"{sequence_no:012d}.json"

    def read(self, sequence_no: int) -> Any:
        """Read and deserialize a record."""
        return json.loads(self.entry(sequence_no).read_text())

    def write(self, sequence_no: int, record: Any) -> None:
        """Append a record. Raise ``FileExistsError`` if another writer already used ``sequence_no``."""
        self.entry(sequence_no).publish(json.dumps(record, indent=1))
        self._last_seen = sequence_no
