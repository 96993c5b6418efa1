"""Business rules for pack classification, unit cost and non-sale shipments."""

import tomllib
from dataclasses import dataclass, replace
from decimal import Decimal

# A period is one week for one store. Rows take the period of their file, regardless of their dates.
PERIOD_KEYS = ["store_id", "period_no"]

# An order name is only unique within its store.
ORDER_KEYS = ["store_id", "order_name"]

BARS_PER_PACK = {"case": 168, "box": 7, "bar": 1}

# Sentinel values used in the ledger for shipments without a store order.
SAMPLE_SOURCE = "free_sample"
SENDOUT_SOURCE = "sales_team"
SENDOUT_EMAIL = "SENT TO SALES TEAM"

# Sales channel for in-person orders, which are never shipped.
IN_PERSON_SOURCE = "quick_sale"

# Maximum absolute difference at which two amounts are considered equal.
MONEY_TOLERANCE = Decimal("0.01")


@dataclass(frozen=True)
class PriceBand:
    """A price range that maps to a pack type. Bounds are exclusive; ``None`` means unbounded."""

    pack: str
    above: Decimal | None = None
    below: Decimal | None = None


@dataclass(frozen=True)
class Rules:
    """Configuration for transforming order lines and warehouse charges into ledger rows.

    Attributes:
        line_bands: Ascending price bands used to infer the pack type, which exports omit.
        sample_bands: Price bands for a sample's unit price. If empty, every sample is a box.
        sample_email: Placeholder for the buyer email on free samples in the ledger.
        sendout_keywords: Lower-case phrases that mark a sample as stock for the sales team.
        shipped_only: Exclude order lines with no matching shipment in the week's bill.
        missing_cost: Default cost for a shipment with no numeric fees.
        batch_cost: Production batch cost. Dividing by ``batch_bars`` gives the cost per bar.
        batch_bars: Number of bars in the production batch.
    """

    line_bands: tuple[PriceBand, ...]
    sample_bands: tuple[PriceBand, ...] = ()
    sample_email: str = "FREE SAMPLES"
    sendout_keywords: tuple[str, ...] = ()
    shipped_only: bool = False
    missing_cost: Decimal | None = None
    batch_cost: Decimal = Decimal("39891.91")
    batch_bars: int = 15848


CURRENT_RULES = Rules(
    line_bands=(
        PriceBand("bar", below=Decimal("6.5")),
        PriceBand("box", above=Decimal(20), below=Decimal(100)),
        PriceBand("case", above=Decimal(250), below=Decimal(500)),
    ),
    sendout_keywords=("gtm", "sales team", "sales_team", "gtm campaign", "marketing"),
)

# Rules in effect before cases were sold and before the sales team held stock.
LEGACY_RULES = Rules(
    line_bands=(
        PriceBand("bar", below=Decimal(5)),
        PriceBand("box", above=Decimal(20)),
    ),
    sample_bands=(
        PriceBand("bar", below=Decimal(10)),
        PriceBand("box", above=Decimal(20)),
    ),
    sample_email="FREE SAMPLE BOX",
    shipped_only=True,
    missing_cost=Decimal(0),
)


def load_rules(path: str) -> Rules:
    """Load overrides from a TOML file and apply them to the current rules."""
    with open(path, "rb") as file:
        overrides = tomllib.load(file, parse_float=Decimal)
    for name, value in overrides.items():
        if name.endswith("_bands"):
            overrides[name] = tuple(PriceBand(**band) for band in value)
        elif name == "sendout_keywords":
            overrides[name] = tuple(keyword.lower() for keyword in value)
    return replace(CURRENT_RULES, **overrides)
