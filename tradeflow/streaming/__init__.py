"""Structured Streaming versions of the jobs.

Every job reads its feeds with ``readStream``, checkpoints offsets and state
under a work folder, and writes each micro-batch through ``foreachBatch``
into a folder named after the batch id, so a replayed batch overwrites its
own output instead of adding to it.  ``trigger(availableNow=True)`` drains
what has arrived and stops; a later run with the same work folder resumes
from the checkpoint.  No watermark is used: a trade can change at any age,
so state never expires.
"""
