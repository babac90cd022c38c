"""Incremental versions of the batch jobs, on Structured Streaming.

Every job reads its table as a file stream, keeps its progress in a checkpoint
folder, and makes each micro-batch's output idempotent: the batch's rows are
written to a folder named by the batch id with ``overwrite``, so a batch
replayed after a failure replaces its own earlier attempt instead of adding to
it. Results that depend on all rows seen so far (itemsets, rules) are rebuilt
from those folders and replace the result table on each update: once per run
by default, or after every micro-batch for an always-on stream.

Each job function runs its stream to completion (``availableNow``) and returns
the final result table; pass the same ``state_dir`` again to resume.
"""

__all__ = [
]
