"""Wall-clock log times to epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the log time texts; anything else reads as NULL.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def local_time_to_epoch(text: Column, tz: str = "Europe/Moscow") -> Column:
    """Seconds since the epoch of a ``yyyy-MM-dd HH:mm:ss`` text read as wall-clock time in ``tz``.

    The zone is appended to the text and parsed with it, so the instant does
    not depend on the session or machine time zone.  Text that is not a valid
    time in exactly that layout gives NULL instead of failing the job.
    """
    stamped = F.try_to_timestamp(F.concat(text, F.lit(" " + tz)), F.lit(LOG_TIME_FORMAT + " VV"))
    return F.unix_seconds(stamped)
