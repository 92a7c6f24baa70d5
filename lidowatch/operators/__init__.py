"""DataFrame transformations that can be called directly or through ``DataFrame.transform``."""
