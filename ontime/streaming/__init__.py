"""Structured Streaming jobs: score the flights topic, keep the keyed table, report per batch.

Every job reads a topic from its earliest message, runs its work on each
micro-batch inside ``foreachBatch`` and writes each batch's output to a
folder named after the batch id, replacing it on retry.  With a checkpoint,
a stopped job resumes at the first unprocessed batch and a replayed batch
rewrites the same output, so results are neither lost nor repeated.
"""
