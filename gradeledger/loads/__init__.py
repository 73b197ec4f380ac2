"""Steps that write layers into a warehouse load, shared by batch and streaming jobs."""
