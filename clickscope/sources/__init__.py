"""Readers: the shop's columnar tables and the raw tab-separated drops."""
