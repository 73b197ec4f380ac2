"""Reports over the warehouse layers, implemented as DataFrame transformations."""
