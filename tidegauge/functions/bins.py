"""Expressions for binning by sorted boundaries and computing Population Stability Index (PSI) terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.common import ColumnOrName, as_column

MISSING_BIN = -1

_MAX_UNROLLED_BOUNDARIES = 32

_SMALLEST_FLOAT = 2.0**-149
_LARGEST_FLOAT = 2.0**128 - 2.0**104


def bin_number(
    value: ColumnOrName, boundaries: ColumnOrName, max_boundaries: int | None = None
) -> Column:
    """Return the number of boundaries <= value, or ``MISSING_BIN`` if the value or the array is null.

    Both sides are compared as doubles to avoid rounding large integers to the boundaries' float32 precision.
    ``max_boundaries`` is an optional upper bound on the array length. If it is small enough, the lookup is an
    unrolled binary search that supports codegen.
    """
    double_value = as_column(value).cast("double")
    edges = as_column(boundaries)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(
            F.get(edges, mid) <= double_value, binary_search(mid + 1, high)
        ).otherwise(binary_search(low, mid))

    if max_boundaries is not None and max_boundaries <= _MAX_UNROLLED_BOUNDARIES:
        bin_index = binary_search(0, max_boundaries)
    else:
        bin_index = F.size(F.filter(edges, lambda edge: edge <= double_value))
    return F.when(double_value.isNull() | edges.isNull(), MISSING_BIN).otherwise(
        bin_index
    )


def bin_label(bin_index: ColumnOrName = "bin_no") -> Column:
    """Format a bin index as ``Missing`` or ``bin_{k}``, aliased to ``bin``."""
    bin_index = as_column(bin_index)
    label = F.concat(F.lit("bin_"), bin_index.cast("string"))
    return F.when(bin_index == MISSING_BIN, "Missing").otherwise(label).alias("bin")


def psi_term(proportion: ColumnOrName, other_proportion: ColumnOrName) -> Column:
    """Compute a bin's PSI term, (a - b) * ln(a / b). Null, and so ignored by sums, if either side lacks the bin."""
    a = as_column(proportion)
    b = as_column(other_proportion)
    return (a - b) * F.log(a / b)


def float_at_or_below(value: Column) -> Column:
    """Round a finite double down to the nearest float32, clamping to the finite float32 range.

    Rounding a boundary up would place values equal to the original boundary one bin too low.
    """
    nearest = (
        F.greatest(F.least(value, F.lit(_LARGEST_FLOAT)), F.lit(-_LARGEST_FLOAT))
        .cast("float")
        .cast("double")
    )
    # The step is strictly between 0.5 and 1.5 ULP, so subtracting it rounds to the next lower float32.
    step = F.greatest(F.abs(nearest) * (1.25 * 2.0**-24), F.lit(_SMALLEST_FLOAT))
    return (
        F.when((nearest > value) & (nearest > -_LARGEST_FLOAT), nearest - step)
        .otherwise(nearest)
        .cast("float")
    )
