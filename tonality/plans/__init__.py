"""End-to-end jobs over the review tables: each function takes a session and the folder holding
the tables, and returns a DataFrame (nothing is collected)."""
