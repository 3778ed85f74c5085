"""Table scans, the JSON message codec, topic readers and writers, sinks."""
