"""shoptrail: a Spark-native clickstream pipeline.

Website events arrive as JSON messages on a topic. The bronze layer keeps the
latest version of each event in a keyed table, the silver layer cleanses,
validates and geo-enriches them, and the gold layer groups them into sessions
and computes business metrics (conversion, duration, funnels) for a warehouse.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or a large cluster. I/O sits at the edges, in ``sources`` and
``streaming``; ``plans`` wires the operators into the named jobs.
"""

__version__ = "0.1.0"
