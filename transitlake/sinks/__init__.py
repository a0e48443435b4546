"""Where results go: the raw zone, partitioned tables, the metric store and the manifest topic."""
