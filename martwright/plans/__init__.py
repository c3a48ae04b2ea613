"""DataFrame transformations that clean the raw exports, from order timestamps to the star view."""
