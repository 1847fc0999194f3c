"""Input tables, CSV exports, and the tables that jobs publish."""
