"""Reading stored lines from tables and from JSON Lines store folders."""
