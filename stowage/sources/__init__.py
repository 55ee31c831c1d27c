"""Readers for snapshots, listings and logs, and writers for reports and manifests."""
