"""Parse CSV lines into fields."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import from_csv, lit, regexp_count, regexp_replace

MAX_CSV_FIELDS = "spark.tallymill.maxCsvFields"

_DEFAULT_MAX_CSV_FIELDS = "500000"
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'


def csv_options(spark: SparkSession) -> dict[str, str]:
    """Return CSV options for RFC 4180 escaping: embedded quotes are doubled and backslashes are literal.

    Spark's parser preallocates space for ``maxColumns`` fields and fails on a line that has more.
    """
    return {
        "escape": '"',
        "maxColumns": spark.conf.get(MAX_CSV_FIELDS, _DEFAULT_MAX_CSV_FIELDS),
    }


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields with Spark's CSV parser into a struct of ``_1``, ``_2`` and so on."""
    schema = ", ".join(f"_{position} string" for position in range(1, num_fields + 1))
    return from_csv(line, schema, csv_options(SparkSession.active()))


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, including empty ones."""
    return regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(",")) + 1
