"""DataFrame-to-DataFrame transforms with no I/O, shared by batch and stream jobs."""
