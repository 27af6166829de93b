"""Jobs that maintain Parquet warehouse tables. Each can be safely interrupted and rerun."""
