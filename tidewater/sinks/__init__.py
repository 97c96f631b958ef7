"""Writers at the output edge: Parquet landings (batch and streaming), the Kafka topic,
S3-compatible object stores and atomically replaced table versions."""
