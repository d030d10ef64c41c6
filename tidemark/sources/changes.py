"""Track a run's reads and writes since its last commit, so changes can be replayed after a concurrent write."""

from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, field

from tidemark.sources.store import ConcurrentWriteError


@dataclass(eq=False)
class PendingChange[Result]:
    """A group of related writes and their source tables. Without `make`, the change cannot be replayed.

    `result` holds the latest return value of `make`, so it is consistent with the stored tables once the run commits.
    """

    make: Callable[[], Result] | None
    writes: set[str] = field(default_factory=set)
    reads: set[str] = field(default_factory=set)
    result: Result | None = None


class ChangeSet:
    """The uncommitted changes of one run, in the order they were made."""

    def __init__(self):
        self._made: list[PendingChange] = []
        self._running: ContextVar[PendingChange | None] = ContextVar(
            "running_change", default=None
        )
        # Tables read outside any change, and the subset that has a newer version since that read.
        self._copied: set[str] = set()
        self._outdated: set[str] = set()

    def make[Result](self, apply_change: Callable[[], Result]) -> PendingChange[Result]:
        """Apply and record a replayable change. A nested change becomes part of the enclosing one."""
        if self._running.get() is not None:
            return PendingChange(apply_change, result=apply_change())
        change = PendingChange(apply_change)
        self._run(change)
        self._made.append(change)
        return change

    def note_read(self, table_name: str) -> None:
        if change := self._running.get():
            change.reads.add(table_name)
        else:
            self._copied.add(table_name)
            self._outdated.discard(table_name)

    def check_replaceable(self, table_name: str) -> None:
        """Raise if the table would be overwritten from a stale read that predates another run's commit."""
        change = self._running.get()
        if table_name in self._outdated and not (change and table_name in change.reads):
            raise ConcurrentWriteError(table_name)

    def note_write(self, table_name: str) -> None:
        if change := self._running.get():
            change.writes.add(table_name)
        else:
            self._made.append(PendingChange(None, {table_name}))

    def redo(self, changed_tables: set[str], revert: Callable[[str], None]) -> set[str]:
        """Replay changes that depend directly or transitively on `changed_tables`, and return the tables they wrote."""
        self._outdated |= changed_tables & self._copied
        stale_changes, tables_to_revert = [], set()
        while (
            affected_changes := [
                c
                for c in self._made
                if (c.reads | c.writes) & (changed_tables | tables_to_revert)
            ]
        ) != stale_changes:
            stale_changes, tables_to_revert = affected_changes, set().union(
                *(change.writes for change in affected_changes)
            )
        if unreplayable_writes := [
            name
            for change in stale_changes
            if change.make is None
            for name in change.writes
        ]:
            raise ConcurrentWriteError(*unreplayable_writes)
        for name in tables_to_revert:
            revert(name)
        for change in stale_changes:
            self._run(change)
        return tables_to_revert

    def clear(self) -> None:
        """Clear the recorded changes after they have been committed."""
        self._made.clear()

    def _run(self, change: PendingChange) -> None:
        token = self._running.set(change)
        try:
            change.result = change.make()
        finally:
            self._running.reset(token)
