"""pageworth: what the pages of a web shop are worth, computed with Spark.

The library turns raw shop logs (page requests, paid clicks, add-to-cart
actions and visits) into a per-page figure: the mean click revenue that
follows a view of the page within the same visit, with a bootstrap interval
and a Student-t precision check.

Layout:

* ``sources``   -- explicit-schema readers and writers for the logs and side files.
* ``functions`` -- column expressions: URL paths, local-time parsing, page rules,
  the Student-t tail.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (cleaning, reload
  removal, interval joins, attribution, bootstrap, precision, data checks).
* ``plans``     -- whole jobs and the named queries built from the operators.
* ``streaming`` -- the same results kept current from append-only streams.
"""

from pageworth.config import PageValueConfig

__all__ = ["PageValueConfig"]
