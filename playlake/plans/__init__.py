"""Jobs that write to the lake: the full build, incremental loads and table maintenance."""
