"""A bucket of the exact deduplication index: stored texts with a cuckoo filter (Fan et al., 2014) as a prefilter."""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

_SLOTS_PER_ROW = 4
_INITIAL_ROWS = 64
_MAX_EVICTIONS = 128
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores each digest's 16-bit fingerprint in one of two four-slot rows. The row count must be a power of two."""

    def __init__(self, table: bytes = bytes(2 * _SLOTS_PER_ROW * _INITIAL_ROWS)):
        self.slots = array("H", table)
        self.rows = len(self.slots) // _SLOTS_PER_ROW

    def _other_row(self, row: int, fingerprint: int) -> int:
        return (row ^ fingerprint * 0x5BD1E995 >> 8) % self.rows

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2], "big") or 1
        row = int.from_bytes(digest[2:8], "big") % self.rows
        return fingerprint, row, self._other_row(row, fingerprint)

    def _find(self, value: int, *rows: int) -> int | None:
        for row in rows:
            slots = self.slots[row * _SLOTS_PER_ROW : (row + 1) * _SLOTS_PER_ROW]
            if value in slots:
                return row * _SLOTS_PER_ROW + slots.index(value)
        return None

    def __contains__(self, digest: bytes) -> bool:
        """Test membership, with no false negatives and a false positive rate of about 1 in 10,000."""
        return self._find(*self._places(digest)) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow: a fingerprint was lost and the filter must be rebuilt."""
        fingerprint, row, alt_row = self._places(digest)
        for eviction in range(_MAX_EVICTIONS):
            if (free_slot := self._find(_EMPTY_SLOT, row, alt_row)) is not None:
                self.slots[free_slot] = fingerprint
                return True
            victim_slot = (
                row * _SLOTS_PER_ROW + (fingerprint + eviction) % _SLOTS_PER_ROW
            )
            fingerprint, self.slots[victim_slot] = self.slots[victim_slot], fingerprint
            row = alt_row = self._other_row(row, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest that is known to be in the filter."""
        self.slots[self._find(*self._places(digest))] = _EMPTY_SLOT


@dataclass
class IndexEntry:
    """An indexed text with its canonical document id, occurrence count and, if newly inserted, source row id."""

    digest: bytes
    content: bytes
    keep_id: int | None
    copies: int = 0
    row_id: int | None = None


class IndexBucket:
    """Index entries keyed by digest. Lookups check the filter first and verify hits against the stored content."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored: dict[bytes, list[IndexEntry]] = {}

    def __iter__(self) -> Iterator[IndexEntry]:
        for entries in self.stored.values():
            yield from entries

    def find(self, digest: bytes, content: bytes) -> IndexEntry | None:
        """Return the entry for a text, or None if it is not indexed."""
        if digest not in self.filter:
            return None
        return next(
            (
                entry
                for entry in self.stored.get(digest, ())
                if entry.content == content
            ),
            None,
        )

    def restore(self, entry: IndexEntry) -> None:
        """Store an entry without updating the filter."""
        self.stored.setdefault(entry.digest, []).append(entry)

    def insert(self, new_entry: IndexEntry) -> IndexEntry:
        """Upsert an entry, summing the counts if its text is already indexed, and return the stored entry."""
        if entry := self.find(new_entry.digest, new_entry.content):
            entry.copies += new_entry.copies
            return entry
        self.restore(new_entry)
        fits = len(self.stored[new_entry.digest]) > 1 or self.filter.add(
            new_entry.digest
        )
        while not fits:
            self.filter = CuckooFilter(bytes(4 * len(self.filter.slots)))
            fits = all(map(self.filter.add, self.stored))
        return new_entry

    def delete(self, digest: bytes, content: bytes) -> None:
        """Delete a text if present. Verify first so a false positive cannot remove another text's fingerprint."""
        if entry := self.find(digest, content):
            self.stored[digest].remove(entry)
            if not self.stored[digest]:
                del self.stored[digest]
                self.filter.remove(digest)
