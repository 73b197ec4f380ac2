"""Business logic for each warehouse layer, implemented as DataFrame transformations."""
