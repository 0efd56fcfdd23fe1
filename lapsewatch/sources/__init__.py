"""Reading, checking and loading the input tables."""
