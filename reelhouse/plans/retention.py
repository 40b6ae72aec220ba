"""Keeping storage from growing with every load."""

from __future__ import annotations

from reelhouse.plans.sales_by_film import LoadTables


def retire_versions(tables: LoadTables, keep: int = 3) -> list[str]:
    """Remove the warehouse's versions before the ``keep`` newest complete ones, and what stopped loads left.

    Leftovers are unfinished versions, which don't count towards ``keep``, and stages. The
    newest complete version is never touched, so readers always find one. No load may run
    meanwhile. A second run changes nothing.

    Only folders that this run wrote are removed. Those of other runs that may go are
    returned, for whoever owns them.
    """
    foreign = tables.warehouse.retire(keep)
    if tables.stage.exists():
        tables.stage.drop()
    return foreign + tables.stage.retire(keep=1)
