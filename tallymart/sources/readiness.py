"""Check that the star schema is fully loaded before reports, exports and refreshes use it."""

from __future__ import annotations

from tallymart.operators.constraints import ConstraintViolation
from tallymart.schema.tables import FACT
from tallymart.sources.warehouse import Warehouse


class IncompleteLoadError(ConstraintViolation):
    """The star schema is not fully loaded and must not be used downstream."""


def has_star_schema(warehouse: Warehouse) -> bool:
    """Return whether the fact table has been built since the warehouse was last reset."""
    return warehouse.holds(FACT) and not warehouse.notes(FACT).get("awaits_load")


def require_star_schema(warehouse: Warehouse) -> None:
    """Raise ``IncompleteLoadError`` if the fact table is not built or publishing did not finish."""
    if not has_star_schema(warehouse) or warehouse.progress.latest()[1].get(
        "publishing"
    ):
        raise IncompleteLoadError(
            f"{warehouse.root.path} has no finished load; run or resume one"
        )
