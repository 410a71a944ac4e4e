"""Date and time parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD' with an optional ' HH:MM' or 'THH:MM' and optional ':SS'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def parse_timestamp_text(col: Column) -> Column:
    """Text in the accepted layout becomes ``timestamp_ntz``; any other text
    and impossible dates (``2023-02-30``) become null."""
    text = col.cast("string")
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
