"""Domain logic as DataFrame transformations. This package does not publish any output."""
