"""Composite plans: every dashboard panel for one instant, for every request, or for every hour."""
