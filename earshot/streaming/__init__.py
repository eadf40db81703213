"""Structured Streaming versions of the counters and signatures.

Running counts per key live in Spark's state store under a checkpoint folder, so
a restart resumes where the last committed micro-batch ended.  Signatures need
no state: each micro-batch gives those of its own plays.  Results leave through
``foreachBatch``: every micro-batch writes its rows into its own ``batch_id=N``
folder with overwrite, so a micro-batch replayed after a failure replaces its
own output instead of adding to it.  Each call folds the new batches into the
result of the call before.
"""
