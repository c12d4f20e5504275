"""Jobs that move pins between data stores, with source and target locations as parameters."""
