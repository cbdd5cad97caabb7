"""A mapping whose values are made on first use."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

Value = TypeVar("Value")


class LazyMapping(Mapping[str, Value]):
    """Makes each value once, also when several threads ask for it at the same time.

    Opening a table lists its files and staging one runs a job, so a caller should only pay for the
    tables it uses.
    """

    def __init__(self, names: Iterable[str], make: Callable[[str], Value]):
        self._locks = {name: threading.Lock() for name in names}
        self._values: dict[str, Value] = {}
        self._make = make

    def __getitem__(self, name: str) -> Value:
        with self._locks[name]:
            if name not in self._values:
                self._values[name] = self._make(name)
        return self._values[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)
