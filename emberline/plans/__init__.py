"""Composite jobs: the refreshes of the typed table and of the stored totals."""
