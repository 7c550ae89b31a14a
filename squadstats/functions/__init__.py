"""Column expressions shared by the batch, stream and page-extraction jobs."""
