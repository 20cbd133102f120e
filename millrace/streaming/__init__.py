"""Run operators on Structured Streaming with exactly-once semantics across restarts.

Jobs keep per-key state in Spark's state store and use Spark's timers. Spark sends all rows for a key to one task of a
stateful function and advances the watermark only once per micro-batch. Row-level processing therefore runs separately
in ``foreachBatch``, where the batch operators can split hot keys and compute a per-row watermark.
"""
