"""Structured Streaming jobs over the payment and order feeds.

Streams read new feed files as they land.  Every query keeps its progress in
a checkpoint folder next to its output, so a stopped query restarts where it
left off.  Each micro-batch writes its rows to a folder named after its batch
id, so a batch replayed after a failure rewrites its own folder instead of
adding a second copy.  Aggregating queries keep their running results in
Spark's state store and write the rows each micro-batch changed; the current
table is the newest change per key.
"""
