"""DataFrame-to-DataFrame steps. Nothing here starts a Spark job on its own."""
