"""Structured Streaming versions of the incremental fleet reports.

The trip log is re-sent and corrected: a trip arrives first as an
``In Transit`` record and later as its completed record, and copies are
re-sent. Each micro-batch is merged into a stored table with one row for each
trip (``sources.trip_table``). A record that takes effect there counts with
``sign = +1`` and the one that it replaces with ``sign = -1``, so a report that
must take back a trip's old contribution is a sum of signed contributions,
written per micro-batch and summed again when read.
"""
