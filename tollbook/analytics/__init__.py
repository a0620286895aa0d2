"""Reports on fees, calls, users and storage."""
