"""Typed scans of the shop tables, versioned table writes and JSON exports."""
