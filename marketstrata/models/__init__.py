"""Bronze, silver and gold models, implemented as DataFrame transformations."""
