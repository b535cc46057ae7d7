"""Business rules for orders: revenue threshold, tax and line parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, when

from tallymill.functions.numbers import DECIMAL_PATTERN
from tallymill.functions.text import strip_padding

# Orders above the threshold count as revenue. Amounts are multiplied by the factor to include tax.
REVENUE_THRESHOLD = 50.0
TAX_FACTOR = 1.1

_TWO_FIELDS = r"\A[^,]*+,[^,]*+,"
_ORDER_LINE = rf"{_TWO_FIELDS}[\x00-\x20]*+{DECIMAL_PATTERN}[\x00-\x20]*+(?:,|\z)"


def counts_as_revenue(amount: Column) -> Column:
    """Return whether an amount is strictly above the threshold. Spark treats NaN as greater than any number."""
    return amount > REVENUE_THRESHOLD


def with_tax(amount: Column) -> Column:
    """Return the amount including tax, without rounding."""
    return amount * TAX_FACTOR


def is_order_line(line: Column) -> Column:
    """Return whether a line has a third field that is a decimal number, ignoring padding."""
    return line.rlike(_ORDER_LINE)


def parse_order_record(line: Column) -> dict[str, Column]:
    """The columns of a line ``orderId,customerId,amount`` that is known to be an order line.

    The line is cut at every comma: quotes mean nothing, padding is stripped and further fields are ignored.
    Ids stay text and are never checked.
    """
    fields = split(line, ",", 4)
    return {
        "order_id": strip_padding(get(fields, 0)),
        "customer_id": strip_padding(get(fields, 1)),
        "amount": get(fields, 2).try_cast("double"),
    }


def parse_order_fields(line: Column) -> dict[str, Column]:
    """Parse an unvalidated line like `parse_order_record`, adding a ``reason`` column for malformed lines.

    The reason is "short_line" if the third field is missing and "bad_amount" if it is not a decimal number.
    For malformed lines, ``amount`` is null and the ids are unreliable.
    """
    record = parse_order_record(line)
    is_valid = is_order_line(line)
    return record | {
        "amount": when(is_valid, record["amount"]),
        "reason": when(is_valid, None)
        .when(line.rlike(_TWO_FIELDS), "bad_amount")
        .otherwise("short_line"),
    }
