"""Display labels and bands for the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money label units, largest first: (suffix, power of ten, decimal places).
MONEY_UNITS = (("B", 9, 2), ("M", 6, 0), ("K", 3, 0))

# Temperature band width in °F, and the keys of the two open-ended bands.
BAND_WIDTH = 10
COLDEST_BAND = 0
HOTTEST_BAND = 100


def prefixed_label(prefix: str, value: Column) -> Column:
    """Build a label such as `Store 7`, or null if the value is null."""
    return F.concat(F.lit(prefix), value.cast("string"))


def money_label(amount: Column) -> Column:
    """Format a decimal amount in the largest applicable unit, such as `$-1M`; empty for null.

    Uses half-even rounding. The amount is rounded before it is scaled, so the division is exact
    and cannot introduce a double-rounding error.
    """
    unit_labels = []
    for suffix, power, places in MONEY_UNITS:
        scaled = (F.bround(amount, places - power) / 10**power).cast(
            DecimalType(38, places)
        )
        label = F.concat(scaled.cast("string"), F.lit(suffix))
        unit_labels.append(F.when(F.abs(amount) >= 10**power, label))
    formatted = F.coalesce(*unit_labels, F.format_number(F.bround(amount, 0), 0))
    return F.coalesce(prefixed_label("$", formatted), F.lit(""))


def price_label(price: Column) -> Column:
    """Format a decimal price to the cent with half-even rounding, such as `$3.12`."""
    return prefixed_label("$", F.bround(price, 2).cast(DecimalType(38, 2)))


def month_name(month: Column | str) -> Column:
    """Convert a month number (1 to 12) to its abbreviated name (Jan to Dec)."""
    return F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))


def temperature_band_floor(temperature: Column) -> Column:
    """Return the lower bound of a temperature's band. For example, -0.5 gives -10."""
    return (F.floor(temperature / BAND_WIDTH) * BAND_WIDTH).cast("int")


def band_key(band_floor: Column) -> Column:
    """Clamp a band's lower bound so that extreme temperatures fall in the open-ended bands."""
    capped = F.when(band_floor > HOTTEST_BAND, HOTTEST_BAND)
    return capped.when(band_floor < COLDEST_BAND, COLDEST_BAND).otherwise(band_floor)


def band_label(key: Column) -> Column:
    """Return the label for a temperature band, such as `60–69°F`."""
    upper_bound = key + BAND_WIDTH - 1
    range_label = F.concat(
        key.cast("string"), prefixed_label("–", upper_bound), F.lit("°F")
    )
    return (
        F.when(key == COLDEST_BAND, f"Below {COLDEST_BAND + BAND_WIDTH}°F")
        .when(key == HOTTEST_BAND, f"{HOTTEST_BAND}°F+")
        .otherwise(range_label)
    )
