"""End-to-end pipeline: load a delivery, then refresh all standard analyses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from staylake.jobs.analyse import PREVIEW_ROWS, analyse
from staylake.jobs.load import Delivery
from staylake.sources.results import ResultStore
from staylake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FullRunResult:
    """The loaded delivery, which provides the per-file load report, and the saved results keyed by analysis name."""

    delivery: Delivery
    results: dict[str, DataFrame]


def load_and_analyse(
    catalog: DataFrame,
    warehouse: Warehouse,
    day: date,
    *,
    landing_root: str | None = None,
    strict: bool = False,
    reload: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> FullRunResult:
    """Run the load job and, if it succeeds, the analysis job. The warehouse tables are their only shared state."""
    delivery = Delivery(catalog, landing_root)
    delivery.load(warehouse, day, strict=strict, reload=reload)
    store = ResultStore(warehouse.spark, warehouse.root)
    return FullRunResult(
        delivery, analyse(warehouse.current(), store, day, preview_rows=preview_rows)
    )
