"""DataFrame -> DataFrame building blocks of the sentiment work."""
