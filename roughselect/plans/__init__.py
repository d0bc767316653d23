"""How work is laid out on a cluster: reuse of results, size checks, skew and global order."""
