"""Pack classification by price, pack-to-bar unit conversion, and cost of goods sold (COGS)."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekbook.functions.amounts import TOTAL, or_zero
from weekbook.rules import BARS_PER_PACK, CURRENT_RULES, PriceBand, Rules


def classify_pack(
    price: Column, bands: Sequence[PriceBand], pack_count: Column | Decimal = Decimal(1)
) -> Column:
    """Return the pack type whose price band contains the price, or null if no band matches.

    The bounds are multiplied by ``pack_count``, since dividing ``price`` would introduce rounding.
    """
    candidates = []
    for band in bands:
        in_band = price.isNotNull()
        if band.above is not None:
            in_band &= price > pack_count * band.above
        if band.below is not None:
            in_band &= price < pack_count * band.below
        candidates.append(F.when(in_band, band.pack))
    return F.coalesce(*candidates)


def classify_sample(total_price: Column, quantity: Column, rules: Rules) -> Column:
    """Classify a sample's pack by unit price, or as ``box`` if the rules have no sample bands."""
    if not rules.sample_bands:
        return F.lit("box")
    return F.when(
        quantity > 0, classify_pack(total_price, rules.sample_bands, quantity)
    )


def to_base_units(pack: Column, quantity: Column) -> Column:
    """Convert a pack quantity to bars; 0 if the pack type or the quantity is unknown."""
    pack_sizes = F.create_map(*map(F.lit, chain(*BARS_PER_PACK.items())))
    return or_zero(quantity * F.try_element_at(pack_sizes, pack).cast("decimal(3,0)"))


def line_cogs(bars: Column, rules: Rules = CURRENT_RULES) -> Column:
    """Compute COGS for one ledger row, as an unrounded double."""
    return bars.cast("double") * (float(rules.batch_cost) / rules.batch_bars)


def total_cogs(bars: Column, rules: Rules = CURRENT_RULES) -> Column:
    """Compute COGS for an aggregated bar count, as a decimal that rounds to the correct cent."""
    cost = bars.cast(TOTAL) * rules.batch_cost / Decimal(rules.batch_bars)
    return cost.cast("decimal(34,12)")
