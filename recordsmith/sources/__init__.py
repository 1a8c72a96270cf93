"""Reading landing tables and delimited files; writing text and table outputs."""
