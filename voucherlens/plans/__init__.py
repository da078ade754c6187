"""Jobs that read, transform and write: segmenting, warehouse refresh and
history merges."""
