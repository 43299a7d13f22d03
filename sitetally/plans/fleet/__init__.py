"""Vehicle fleet pipelines: ingestion and analysis of the nine spreadsheet types exported by the depots."""
