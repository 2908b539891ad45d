"""Data sources and storage: source definitions, CSV files and warehouse tables."""
