"""DataFrame transformations that stay distributed under heavy key skew."""
