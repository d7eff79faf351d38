"""End-to-end jobs over a table folder (``run_*``) and the market reports."""
