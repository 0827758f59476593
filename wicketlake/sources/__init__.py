"""Reading and writing: landing folders, the raw store, warehouse tables."""
