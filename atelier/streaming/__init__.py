"""Incremental versions of the totals, fed by orders and lines that arrive as files."""
