"""String normalization for matching tags across source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(tag: Column | str) -> Column:
    """Uppercase the tag without trimming, matching how registry lookups compare tags."""
    return F.upper(tag)


def normalize_tag(tag: Column | str) -> Column:
    """Trim and uppercase the tag, returning null if it is blank."""
    return F.when(~is_blank(tag), F.upper(F.trim(tag)))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))
