"""Readers for landed extracts, stored tables, the inbox and workbooks."""
