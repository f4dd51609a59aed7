"""Whole-table jobs (landing to risk) and the named queries built on them."""
