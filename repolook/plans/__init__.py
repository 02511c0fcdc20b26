"""Query plans: each function takes a session and a tables folder and returns a DataFrame."""
