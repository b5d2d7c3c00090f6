"""Readers and writers: tables, landing lines, insert batches, snapshots and rejects."""
