"""Column helpers shared by every query."""
