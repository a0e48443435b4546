"""Readers for the stored tables: poll log, snapshots, raw-zone listing, manifest topic, flat records."""
