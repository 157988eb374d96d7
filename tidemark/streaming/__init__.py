"""Structured Streaming jobs. Each runs the batch operators per micro-batch through
``foreachBatch``, with the landing tables' keys as the only deduplication state, so a
restart from the checkpoint, or a full replay from a fresh one, adds nothing."""
