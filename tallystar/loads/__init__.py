"""Jobs that load warehouse tables from change feeds and text exports."""
