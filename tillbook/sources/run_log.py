"""Log of daily close outcomes, stored alongside the tables for schedulers, monitors and reports to read."""

import json
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any

from tillbook.sources.files import Folder
from tillbook.sources.warehouse import Warehouse


class RunLog:
    """Run history, stored as one small JSON file per run in the warehouse's `runs` folder."""

    def __init__(self, warehouse: Warehouse):
        self._folder = Folder(warehouse.spark, f"{warehouse.path}/runs")

    def record(self, status: str, **details: Any) -> None:
        entry = {
            "status": status,
            "ended_at": datetime.now(timezone.utc).isoformat(),
            **details,
        }
        self._folder.add_text(
            f"{len(self._folder.names()) + 1:010d}.json", json.dumps(entry, indent=2)
        )

    def latest(self) -> dict[str, Any] | None:
        return next(self._newest_first(), None)

    def table_versions(self) -> dict[str, int]:
        """Return the table versions from the latest run that recorded them. They form a consistent snapshot."""
        return next(
            (run["tables"] for run in self._newest_first() if "tables" in run), {}
        )

    def _newest_first(self) -> Iterator[dict[str, Any]]:
        return (
            json.loads(self._folder.read_text(name))
            for name in reversed(self._folder.names())
        )
