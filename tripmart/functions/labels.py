"""Display names of dimension members."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for the known vendor and payment codes.
VENDOR_NAMES = {1: "vendor_1", 2: "vendor_2"}
PAYMENT_NAMES = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}

CARD, CASH, UNKNOWN_PAYMENT = 1, 2, 5


def code_label(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Look up the label for a code, falling back to ``default`` for unmapped codes."""
    lookup = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def vendor_label(vendor_id: Column) -> Column:
    """Return the vendor label, or ``unknown_vendor`` for unmapped ids."""
    return code_label(vendor_id, VENDOR_NAMES, "unknown_vendor")


def payment_label(payment_type_id: Column) -> Column:
    """Return the payment type label, or ``other_payment_type`` for unmapped ids."""
    return code_label(payment_type_id, PAYMENT_NAMES, "other_payment_type")


def location_label(prefix: str, location_id: Column) -> Column:
    """Build a location label by concatenating the prefix and the location id."""
    return F.concat(F.lit(prefix), location_id.cast("string"))
