"""Generic operators: storage, contracts, incremental loads, snapshots, checks, windows."""
