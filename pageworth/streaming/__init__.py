"""Structured Streaming versions of the page-value results.

The logs are read as append-only file streams.  Rows may arrive in any
order, late or repeated, and reload removal and attribution depend on a
user's whole history, so the stateful queries keep each micro-batch's rows
in per-batch "bronze" partitions and recompute the users a batch touches
from everything stored (see ``plans.incremental``).  The micro-batch id is
the run id, so a batch replayed after a restart rewrites the same partition
and commits the same run: nothing is lost or counted twice.
"""
