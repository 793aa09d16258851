"""Message sources and sinks: Kafka, file-based substitutes for Kafka, and stored datasets."""
