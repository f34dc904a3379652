"""quaywatch: railway liveboard monitoring on Apache Spark.

Polled arrival and departure boards (JSON documents on a message log) are
parsed, flattened to one typed row per train, aligned by station, vehicle,
platform and poll minute with a full outer join, and stored as a keyed
liveboard table.  The same DataFrame functions serve batch jobs and
Structured Streaming queries; analytics over the log and the stored table
are plain DataFrame plans on top.
"""

__version__ = "0.1.0"
