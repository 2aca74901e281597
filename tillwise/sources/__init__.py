"""Data sources and sinks: input files, warehouse tables and the shared scratch directory."""
