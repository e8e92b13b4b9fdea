"""Storage-independent access to the typed listings, calendar and reviews of all cities."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylake.datasets import Dataset
from staylake.operators.snapshots import build_snapshot_filter


class MarketReader(ABC):
    """Read access to the three datasets."""

    @abstractmethod
    def history(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's cleaned rows across all snapshots."""

    @abstractmethod
    def snapshots(self, dataset: Dataset) -> DataFrame:
        """Return the distinct (`city`, `snapshot_date`) pairs for which the dataset has rows."""

    def current(
        self, cities: Sequence[str] | None = None, until: str | None = None
    ) -> "CurrentMarket":
        """Return a view of each city's latest snapshot, optionally filtered by city or as of an earlier date."""
        return CurrentMarket(self, cities, until)

    def latest(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's rows from each city's latest snapshot."""
        return self.current().rows(dataset)


class CurrentMarket:
    """A view of one snapshot per city. The selection is cached, so all reports in a run read the same snapshots."""

    def __init__(
        self, market: MarketReader, cities: Sequence[str] | None, until: str | None
    ):
        self._market = market
        self._cities = cities
        self._until = until
        self._filters: dict[Dataset, Callable[[DataFrame], DataFrame]] = {}

    def rows(self, dataset: Dataset, matching: Dataset | None = None) -> DataFrame:
        """Return the dataset's rows from its latest snapshots, or from those of the `matching` dataset if given.

        The two differ when a file was missing from a city's latest delivery.
        """
        ref_dataset = matching or dataset
        if ref_dataset not in self._filters:
            self._filters[ref_dataset] = build_snapshot_filter(
                self._candidates(ref_dataset), newest_only=True
            )
        return self._market.history(dataset).transform(self._filters[ref_dataset])

    def _candidates(self, dataset: Dataset) -> DataFrame:
        snapshots_df = self._market.snapshots(dataset)
        if self._cities is not None:
            snapshots_df = snapshots_df.filter(col("city").isin(list(self._cities)))
        if self._until is not None:
            snapshots_df = snapshots_df.filter(col("snapshot_date") <= self._until)
        return snapshots_df
