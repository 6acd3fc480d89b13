"""DataFrame transformations for analyzing businesses, check-ins, reviews and users."""
