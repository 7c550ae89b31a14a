"""Readers and writers: stored tables, CSV landings, downloaded archives, outputs."""
