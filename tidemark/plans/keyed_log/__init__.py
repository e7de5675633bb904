"""Publishing, consuming and auditing a partitioned log of keyed integers."""
