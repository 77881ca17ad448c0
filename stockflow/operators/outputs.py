"""Results that are built only when somebody asks for them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame


class Outputs(Mapping[str, DataFrame]):
    """Named results of one computation. Each is built at its first use and then kept, so a caller that
    only wants the new table does not pay for numbering audit rows."""

    def __init__(self, **builders: Callable[[], DataFrame]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)
