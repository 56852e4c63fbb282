"""URL handling for raw request texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_path(request: Column) -> Column:
    """The path part of a raw request, the string the page rules match against.

    The path is the request up to (not including) its first ``?`` or ``#``.
    A request that does not start with ``/`` has no path (the empty string);
    a NULL request has a NULL path.  Nothing is decoded, trimmed or
    case-folded, so malformed escapes and raw Unicode pass through unchanged.
    """
    cut = F.substring_index(F.substring_index(request, "?", 1), "#", 1)
    return (F.when(request.isNull(), F.lit(None).cast("string"))
            .when(request.startswith("/"), cut)
            .otherwise(F.lit("")))
