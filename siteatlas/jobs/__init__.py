"""End-to-end jobs. Each publishes a versioned output (see `storage.versions`) and returns its result."""
