"""Ready-made jobs over the film catalogue, each a function of (spark, base_dir)."""
