"""logwarden: security-event analytics on Spark.

Raw Linux auth-log lines, network flow exports and Windows security events are
parsed and normalised into one unified event table, scored by detection rules
and a distributed Isolation Forest, triaged, and summarised by report queries.
Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``.
"""

__version__ = "0.1.0"
