"""Business pipelines, with one package per domain."""
