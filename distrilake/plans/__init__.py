"""Jobs: each reads the exported feeds of one folder, runs operators, writes
its layer where it has one, and returns the result as a DataFrame."""
