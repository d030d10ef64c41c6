"""DataFrame-to-DataFrame transformations, independent of storage paths. `tidemark.plans` composes them into jobs."""
