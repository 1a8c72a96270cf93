"""DataFrame-to-DataFrame building blocks. Nothing here reads paths or collects rows."""
