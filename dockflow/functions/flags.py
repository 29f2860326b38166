"""Status flags of the availability feed.

The feed sends flags as French text ("OUI"/"NON") in varying case and with
stray white space. A flag is true only for the text ``oui`` once surrounding
white space is removed and case ignored; anything else, null included, is
false, so a parsed flag is never null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: every Unicode white space character plus the
# four information separators U+001C..U+001F that Python's str.strip removes.
SURROUNDING_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
YES_TEXT = "oui"


def strip_unicode_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (tabs, no-break spaces...)."""
    return F.regexp_replace(text, SURROUNDING_SPACE, "")


def parse_yes_flag(value: Column) -> Column:
    """True when ``value`` reads ``oui`` after stripping and lower-casing."""
    text = strip_unicode_space(value.cast("string"))
    return F.lower(text).eqNullSafe(F.lit(YES_TEXT))
