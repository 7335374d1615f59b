"""DataFrame -> DataFrame building blocks of the metric jobs."""
