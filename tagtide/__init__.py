"""Track, publish, count and index streams of social posts with Apache Spark."""

__version__ = "0.1.0"
