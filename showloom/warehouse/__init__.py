"""Build and maintain the nine warehouse tables: keys, bridges, constraints, edits and merges."""
