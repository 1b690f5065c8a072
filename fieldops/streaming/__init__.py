"""Structured Streaming jobs over the feeds.

Messages can arrive weeks late, out of order and duplicated, and none may be lost. A watermark
would drop late data, and without one Spark's state store would grow unbounded on the executors.
The jobs therefore keep their state in partitioned tables on shared storage, and each micro-batch
reads only the affected partitions: their current rows plus a few recent changes.

``sql/`` defines each job's expected final result in DuckDB SQL, for the tests.
"""
