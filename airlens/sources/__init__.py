"""Readers for the readings table (files or JDBC), the landing feed and the request log."""
