"""Bin numeric values into labelled bands."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import first_match


@dataclass(frozen=True)
class Bands:
    """Bins defined by n strictly increasing edges and n + 1 unique labels."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.edges or any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"edges must ascend: {self.edges}")
        if not len(self.labels) == len(set(self.labels)) == len(self.edges) + 1:
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) + 1} different labels"
            )

    def left_closed(self, value: Column) -> Column:
        """Bin into [low, high) intervals. Null, NaN and values at or above the last edge get the last label."""
        return first_match(
            {label: value < edge for label, edge in zip(self.labels, self.edges)},
            self.labels[-1],
        )

    def right_closed(self, value: Column, lower_bound: float = 0) -> Column:
        """Bin into (low, high] intervals. Null, NaN and values at or below lower_bound map to null."""
        band = first_match(
            {label: value <= edge for label, edge in zip(self.labels, self.edges)},
            self.labels[-1],
        )
        return F.when((value > lower_bound) & ~F.isnan(value), band)

    def position(self, label: Column) -> Column:
        """Return the label's 1-based index, for sorting in band order rather than alphabetically."""
        return F.array_position(F.lit(list(self.labels)), label).cast("int")


# The labels are German because dashboards filter on them: small, medium, large, enterprise; new, active, established.
ORDER_SIZES = Bands(
    edges=(50, 200, 1000), labels=("klein", "mittel", "groß", "enterprise")
)
CUSTOMER_TIERS = Bands(edges=(90, 365), labels=("neu", "aktiv", "bestandskunde"))
