"""Jobs: each reads stored tables from a folder and returns (or stores) a result."""
