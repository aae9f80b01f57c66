"""Streaming loads: feeds read as streams, written by key into stores.

Every load reads its topic with Structured Streaming, processes each
micro-batch with ordinary DataFrame operators inside ``foreachBatch`` and
writes the batch into a :class:`~shopstream.streaming.store.KeyedStore`.
Stores are write-once folders reduced to one row per key when read, so a
replayed or retried micro-batch, or a restart from the checkpoint, changes
nothing.
"""

__all__ = []
