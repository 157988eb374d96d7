"""DataFrame -> DataFrame building blocks. Only sinks and composed jobs write."""
