"""Persistent tables that are updated incrementally by scheduled or streaming jobs.

Every update has a batch ID and is idempotent: reapplying a batch is a no-op. To resume an
interrupted run, replay the same batches in the same order.
"""
