"""landfall: land multi-topic broker logs in analytics-ready tables with Spark.

The library reads binary broker records (as a stream or a batch), routes them by
topic, decodes their Avro payloads against a schema registry without failing on
bad records, derives ingest-time and device-time columns, and appends the rows to
time-partitioned topic tables whose schemas can grow, with replay-safe writes,
checkpointed restarts and one monitoring row per write.
"""

__version__ = "0.1.0"
